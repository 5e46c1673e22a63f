WITH boxes AS (
    SELECT *, p.ball_x + least(ivx, 0) AS x0, p.ball_x + greatest(ivx, 0) + 10 AS x1,
        p.ball_y + least(ivy, 0) AS y0, p.ball_y + greatest(ivy, 0) + 10 AS y1
    FROM flight_steps
    WHERE wall IS NULL
)
SELECT match_id, seq, round_no, ball_x, ball_y, p.ball_x + ivx AS expected_x, p.ball_y + ivy AS expected_y,
    ball_vx, ball_vy, in_vx, in_vy, ball_x = expected_x AND ball_y = expected_y AS position_ok,
    ball_vx = ivx AND ball_vy = ivy AS velocity_ok
FROM boxes
WHERE NOT (position_ok AND velocity_ok) AND (
    platform_1p_x BETWEEN x0 - 40 AND x1 AND platform_1p_y BETWEEN y0 - 10 AND y1
    OR platform_2p_x BETWEEN x0 - 40 AND x1 AND platform_2p_y BETWEEN y0 - 10 AND y1
    OR difficulty = 'HARD' AND blocker_x BETWEEN x0 - 30 AND x1 AND blocker_y BETWEEN y0 - 20 AND y1) IS NOT TRUE
