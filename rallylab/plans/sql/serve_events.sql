SELECT f.match_id, f.seq, round_no, serving_side AS server, frame AS wait_frames,
    if(ball_vx < 0, 'LEFT', 'RIGHT') AS direction,
    frame >= 150 AND coalesce(r.action NOT IN ('SERVE_TO_LEFT', 'SERVE_TO_RIGHT'), true) AS forced,
    server = if(round_no % 2 = 1, '1P', '2P') AS side_ok,
    ball_x = if(server = '1P', platform_1p_x, platform_2p_x)::BIGINT + 15
        AND ball_y = if(server = '1P', 410, 80) AS position_ok,
    abs(ball_vx::BIGINT) = init_vel AND ball_vy = if(server = '1P', -1, 1) * init_vel::BIGINT AS speed_ok,
    side_ok AND position_ok AND speed_ok AS ok
FROM frame_steps f
LEFT JOIN normalize_commands r ON r.match_id = f.match_id AND r.seq = f.seq - 1 AND r.side = f.serving_side
WHERE ball_served AND NOT p.ball_served AND serving_side IN ('1P', '2P')
