SELECT f.match_id, f.seq, frame, serving_side AS server, coalesce(r.action, k.action) AS command,
    CASE WHEN r.action IS NOT NULL THEN 'reply' WHEN k.action IS NOT NULL THEN 'keys' END AS command_source,
    ball_vx, CASE
        WHEN NOT ball_served THEN 'IGNORED'
        WHEN command IS NULL THEN 'UNKNOWN'
        WHEN command = 'SERVE_TO_LEFT' THEN if(ball_vx < 0, 'OK', 'WRONG_WAY')
        WHEN command = 'SERVE_TO_RIGHT' THEN if(ball_vx > 0, 'OK', 'WRONG_WAY')
        WHEN frame >= 150 THEN 'FORCED'
        ELSE 'UNASKED' END AS verdict
FROM frame_steps f
LEFT JOIN normalize_commands r ON r.match_id = f.match_id AND r.seq = f.seq - 1 AND r.side = f.serving_side
LEFT JOIN label_key_presses k ON k.match_id = f.match_id AND k.seq = f.seq - 1 AND k.side = f.serving_side
WHERE NOT p.ball_served AND serving_side IN ('1P', '2P') AND (ball_served OR command LIKE 'SERVE%')
