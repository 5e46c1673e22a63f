SELECT match_id, seq, frame, try(ball_x + 400) AS ball_x, ball_y,
    try(platform_1p_x + 400) AS board_1p_x, platform_1p_y AS board_1p_y,
    try(platform_2p_x + 400) AS board_2p_x, platform_2p_y AS board_2p_y,
    if(difficulty = 'HARD', try(blocker_x + 400), NULL) AS obstacle_x,
    if(difficulty = 'HARD', blocker_y, 1000) AS obstacle_y,
    '1P: ' || count(*) FILTER (status IN ('GAME_1P_WIN', 'GAME_DRAW')) OVER w AS caption_1p,
    '2P: ' || count(*) FILTER (status IN ('GAME_2P_WIN', 'GAME_DRAW')) OVER w AS caption_2p,
    'Speed: (' || ball_vx || ', ' || ball_vy || ')' AS caption_speed
FROM unique_frames
WINDOW w AS (PARTITION BY match_id ORDER BY seq)
