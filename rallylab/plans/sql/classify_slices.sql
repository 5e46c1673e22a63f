WITH hits AS (
    SELECT c.*, ivx, if(ivx > 0, 1, -1) AS s,
        if(hit_object = '1P', platform_1p_x::BIGINT - p.platform_1p_x, platform_2p_x::BIGINT - p.platform_2p_x) AS dx,
        CASE WHEN at_wall THEN 'WALL' WHEN sign(dx) * ivx > 0 THEN 'BOOST' WHEN sign(dx) * ivx < 0 THEN 'REVERSE'
            ELSE 'FLAT' END AS slice_kind,
        CASE slice_kind WHEN 'WALL' THEN -ivx WHEN 'BOOST' THEN s * (abs(ivy) + 3) WHEN 'REVERSE' THEN -s * abs(ivy)
            ELSE s * abs(ivy) END AS expected
    FROM contact_events c JOIN flight_steps USING (match_id, seq)
    WHERE is_return AND difficulty <> 'EASY'
)
SELECT match_id, seq, hit_object AS side, in_vx, in_vy, try_cast(dx AS INT) AS paddle_step, slice_kind,
    try_cast(expected AS INT) AS expected_vx, out_vx, out_vx = expected AS ok
FROM hits
