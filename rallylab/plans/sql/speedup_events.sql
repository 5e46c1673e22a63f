SELECT match_id, seq, round_no, frame, ((frame::BIGINT - serve_frame) // 100)::INT AS speedup_no,
    try_cast(init_vel::BIGINT + speedup_no AS INT) AS expected_speed, try_cast(abs(ball_vy::BIGINT) AS INT) AS speed,
    abs(ball_vy::BIGINT) = init_vel::BIGINT + speedup_no AS ok
FROM round_frames
WHERE frame > serve_frame AND (frame::BIGINT - serve_frame) % 100 = 0
