WITH boxes AS (
    SELECT *, p.ball_x + least(ivx, 0) AS x0, p.ball_x + greatest(ivx, 0) + 10 AS x1,
        p.ball_y + least(ivy, 0) AS y0, p.ball_y + greatest(ivy, 0) + 10 AS y1
    FROM flight_steps
    WHERE ivy * ball_vy < 0 OR (ivx * ball_vx < 0 AND wall IS NULL)
)
SELECT match_id, seq, round_no, CASE
        WHEN platform_1p_x BETWEEN x0 - 40 AND x1 AND platform_1p_y BETWEEN y0 - 10 AND y1 THEN '1P'
        WHEN platform_2p_x BETWEEN x0 - 40 AND x1 AND platform_2p_y BETWEEN y0 - 10 AND y1 THEN '2P'
        WHEN difficulty = 'HARD' AND blocker_x BETWEEN x0 - 30 AND x1 AND blocker_y BETWEEN y0 - 20 AND y1
            THEN 'BLOCKER' END AS hit_object,
    in_vx, in_vy, ball_vx AS out_vx, ball_vy AS out_vy, wall IS NOT NULL AS at_wall,
    (hit_object = '1P' AND ball_vy < 0) OR (hit_object = '2P' AND ball_vy > 0) AS is_return
FROM boxes
WHERE hit_object IS NOT NULL
