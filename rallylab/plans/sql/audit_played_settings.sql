WITH commonest AS (
    SELECT match_id, abs(ball_vy::BIGINT) AS serve_speed
    FROM frame_steps
    WHERE ball_served AND NOT p.ball_served
    GROUP BY match_id, serve_speed
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, serve_speed) = 1
)
SELECT match_id, difficulty, init_vel, serve_speed, bool_or(blocker_y <> 0) AS blocker_seen,
    serve_speed = init_vel AS speed_ok, blocker_seen = (difficulty = 'HARD') AS difficulty_ok
FROM unique_frames LEFT JOIN commonest USING (match_id)
GROUP BY match_id, difficulty, init_vel, serve_speed
