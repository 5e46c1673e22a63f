WITH parts AS (
    SELECT line_id, side, string_split(line, ',') AS f,
        list_transform(f, lambda x: if(regexp_full_match(x, '-?[0-9]+'), try_cast(x AS BIGINT), NULL)) AS longs,
        list_transform(longs, lambda x: try_cast(x AS INT)) AS n
    FROM training_lines
    WHERE side IN ('1P', '2P')
)
SELECT line_id, side, longs[1] AS match_id, longs[2] AS seq,
    if(regexp_full_match(f[3], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'),
        try_cast(f[3] AS TIMESTAMPTZ), NULL) AS ts,
    n[4] AS frame, f[5] AS status, n[6] AS ball_x, n[7] AS ball_y, n[8] AS ball_vx, n[9] AS ball_vy,
    lower(f[10]) = 'true' AS ball_served, f[11] AS serving_side, n[12] AS platform_1p_x, n[13] AS platform_1p_y,
    n[14] AS platform_2p_x, n[15] AS platform_2p_y, n[16] AS blocker_x, n[17] AS blocker_y,
    if(f[18] IN ('MOVE_LEFT', 'MOVE_RIGHT', 'SERVE_TO_LEFT', 'SERVE_TO_RIGHT'), f[18], 'NONE') AS action
FROM parts
WHERE len(f) = 18 AND list_count(longs[1:2]) = 2 AND list_count([n[4]] || n[6:9] || n[12:15]) = 9
    AND lower(f[10]) IN ('true', 'false') AND f[5] <> '' AND f[11] <> ''
    AND (f[16] = '' OR n[16] IS NOT NULL) AND (f[17] = '' OR n[17] IS NOT NULL)
