SELECT f.*, side, CASE
    WHEN NOT f.ball_served THEN if(side = f.serving_side, if(f.ball_x >= 95, 'SERVE_TO_LEFT', 'SERVE_TO_RIGHT'), 'NONE')
    WHEN pred_landing_x - (platform_x::BIGINT + 20) < -5 THEN 'MOVE_LEFT'
    WHEN pred_landing_x - (platform_x::BIGINT + 20) > 5 THEN 'MOVE_RIGHT'
    ELSE 'NONE' END AS action
FROM (SELECT DISTINCT * FROM frames) f JOIN side_frames USING (match_id, seq)
WHERE f.status = 'GAME_ALIVE'
