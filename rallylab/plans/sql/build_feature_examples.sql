SELECT match_id, seq, side, ball_x, ball_y, ball_vx, ball_vy, platform_x,
    if(difficulty = 'HARD', coalesce(blocker_x, 0), 0) AS blocker_x,
    if(difficulty = 'HARD', coalesce(blocker_y, 0), 0) AS blocker_y, pred_landing_x
FROM side_frames
WHERE status = 'GAME_ALIVE'
