WITH policies AS (
    SELECT 'follow_' || aim || '_' || dead_zone AS policy, aim, dead_zone
    FROM (VALUES ('landing'), ('ball')) aims(aim), (VALUES (0), (5), (15)) zones(dead_zone)
    UNION ALL SELECT 'stand_still', NULL, NULL
), answers AS (
    SELECT if(side = '1P', agent_1p, agent_2p) AS agent, policy, action,
        if(aim = 'ball', ball_x, pred_landing_x) - platform_x - 20 AS miss, CASE
            WHEN aim IS NULL OR (NOT ball_served AND side <> serving_side) THEN 'NONE'
            WHEN NOT ball_served THEN if(ball_x >= 95, 'SERVE_TO_LEFT', 'SERVE_TO_RIGHT')
            WHEN abs(miss) > dead_zone THEN if(miss < 0, 'MOVE_LEFT', 'MOVE_RIGHT')
            ELSE 'NONE' END AS answer
    FROM side_frames JOIN normalize_commands USING (match_id, seq, side), policies
    WHERE status = 'GAME_ALIVE'
)
SELECT agent, policy, count(*) AS examples, count(*) FILTER (action = answer) AS agreed, agreed / examples AS agreement,
    row_number() OVER (PARTITION BY agent ORDER BY agreed DESC, policy) = 1 AS closest
FROM answers
WHERE agent IS NOT NULL
GROUP BY agent, policy
