-- Steps of a served ball, with its incoming velocity and the wall it reaches.
SELECT *, (frame::BIGINT - serve_frame) % 100 = 0 AS faster,
    p.ball_vx::BIGINT + if(faster, if(p.ball_vx > 0, 1, -1), 0) AS ivx,
    p.ball_vy::BIGINT + if(faster, if(p.ball_vy > 0, 1, -1), 0) AS ivy,
    try_cast(ivx AS INT) AS in_vx, try_cast(ivy AS INT) AS in_vy,
    CASE WHEN p.ball_x + ivx <= 0 THEN 'LEFT' WHEN p.ball_x + ivx >= 190 THEN 'RIGHT' END AS wall
FROM frame_steps
WHERE p.ball_served
