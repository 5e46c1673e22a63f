-- Every valid observation line as a flat frame.
WITH documents AS (
    SELECT line_id, if(json_valid(line), line, NULL)::JSON AS doc FROM scene_lines
), scenes AS (
    SELECT *, CASE
        WHEN json_type(doc, '$."1P"') = 'OBJECT' THEN json_extract(doc, '$."1P"')
        WHEN json_type(doc, '$."2P"') = 'OBJECT' THEN json_extract(doc, '$."2P"')
        ELSE doc END AS scene
    FROM documents
), typed AS (
    SELECT line_id, json_extract_string(doc, '$.ts') AS clock,
        list_transform([json_extract(doc, '$.match_id'), json_extract(doc, '$.seq'), json_extract(scene, '$.frame')],
            lambda x: if(json_type(x) IN ('BIGINT', 'UBIGINT'), try_cast(x::VARCHAR AS BIGINT), NULL)) AS n,
        list_transform(json_extract(scene, ['$.ball', '$.ball_speed', '$.platform_1P', '$.platform_2P', '$.blocker']),
            lambda x: if(regexp_full_match(x::VARCHAR, '\[-?\d+,-?\d+\]')
                AND list_count(try_cast(x::VARCHAR AS INT[])) = 2, try_cast(x::VARCHAR AS INT[]), NULL)) AS xy,
        json_extract_string(scene, '$.status') AS status, json_extract(scene, '$.ball_served')::VARCHAR AS served,
        json_extract_string(scene, '$.serving_side') AS serving_side
    FROM scenes
)
SELECT n[1] AS match_id, n[2] AS seq,
    if(regexp_full_match(clock, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'),
        try_cast(clock AS TIMESTAMPTZ), NULL) AS ts,
    try_cast(n[3] AS INT) AS frame, status, xy[1][1] AS ball_x, xy[1][2] AS ball_y, xy[2][1] AS ball_vx,
    xy[2][2] AS ball_vy, served = 'true' AS ball_served, serving_side, xy[3][1] AS platform_1p_x,
    xy[3][2] AS platform_1p_y, xy[4][1] AS platform_2p_x, xy[4][2] AS platform_2p_y, xy[5][1] AS blocker_x,
    xy[5][2] AS blocker_y, line_id
FROM typed
WHERE list_count(n) = 3 AND frame IS NOT NULL AND list_count(xy[1:4]) = 4 AND served IN ('true', 'false')
    AND status IN ('GAME_ALIVE', 'GAME_1P_WIN', 'GAME_2P_WIN', 'GAME_DRAW') AND serving_side IN ('1P', '2P')
