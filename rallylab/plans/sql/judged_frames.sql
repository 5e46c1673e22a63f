-- Every frame with the status that its ball implies.
SELECT *, CASE
    WHEN ball_y > 430 THEN 'GAME_2P_WIN'
    WHEN ball_y < 60 THEN 'GAME_1P_WIN'
    WHEN ball_vx NOT BETWEEN -40 AND 40 AND ball_vy NOT BETWEEN -40 AND 40 THEN 'GAME_DRAW'
    ELSE 'GAME_ALIVE' END AS expected_status
FROM unique_frames
