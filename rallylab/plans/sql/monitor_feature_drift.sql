WITH collected AS (
    SELECT c.*, m.difficulty = 'HARD' AS hard, if(c.side = '1P', 420, 70) AS target_y, ball_y::HUGEINT AS y,
        abs(ball_vy::HUGEINT) AS speed, 400 * speed AS period, ball_x * speed + ball_vx * CASE
            WHEN (target_y - y) * ball_vy >= 0 THEN abs(target_y - y)
            WHEN ball_vy > 0 THEN 1000 - y - target_y
            ELSE y + target_y END AS reach
    FROM load_training_csv c
    JOIN split_examples s ON s.line_id = c.line_id AND s.split = 'train'
    LEFT JOIN match_settings m ON m.match_id = c.match_id
), wide AS (
    SELECT side, NULL::DATE AS play_date, [ball_x, ball_y, ball_vx, ball_vy,
        if(side = '1P', platform_1p_x, platform_2p_x), if(hard, coalesce(blocker_x, 0), 0),
        if(hard, coalesce(blocker_y, 0), 0),
        if(speed = 0, ball_x, (200 * speed - abs((reach % period + period) % period - 200 * speed)) // speed)
    ]::BIGINT[] AS features
    FROM collected
    UNION ALL
    SELECT side, timezone('UTC', ts)::DATE,
        [e.ball_x, e.ball_y, e.ball_vx, e.ball_vy, platform_x, e.blocker_x, e.blocker_y, floor(pred_landing_x)::BIGINT]
    FROM build_feature_examples e JOIN unique_frames USING (match_id, seq)
    WHERE ts IS NOT NULL AND if(side = '1P', agent_1p, agent_2p) = 'rf'
), long AS (
    SELECT side, play_date, unnest(features) AS v, unnest(['ball_x', 'ball_y', 'ball_vx', 'ball_vy', 'platform_x',
        'blocker_x', 'blocker_y', 'pred_landing_x']) AS feature
    FROM wide
), lists AS (
    SELECT side, play_date, feature, list_sort(list(v)) AS vs, count(*) AS n FROM long GROUP BY ALL
), paired AS (
    SELECT p.*, t.vs AS train, t.n AS train_examples,
        list_sort(list_distinct([t.vs[(k * t.n + 9) // 10] FOR k IN range(1, 10)])) AS cuts, len(cuts) + 1 AS bins
    FROM lists p JOIN lists t ON t.side = p.side AND t.feature = p.feature AND t.play_date IS NULL
    WHERE p.play_date IS NOT NULL
), bounds AS (
    SELECT *, unnest([-9999999999] || cuts) AS low, unnest(cuts || [9999999999]) AS high FROM paired
), shares AS (
    SELECT *, (len(list_filter(vs, lambda v: v > low AND v <= high)) + 1) / (n + bins) AS p,
        (len(list_filter(train, lambda v: v > low AND v <= high)) + 1) / (train_examples + bins) AS t,
        train[1] AS lowest, train[-1] AS highest
    FROM bounds
)
SELECT side, play_date, feature, train_examples, n AS play_examples, bins::INT AS bins, sum((p - t) * ln(p / t)) AS psi,
    psi > 0.25 AS drifted, max(len(list_filter(vs, lambda v: v < lowest OR v > highest))) AS out_of_range
FROM shares
GROUP BY 1, 2, 3, 4, 5, 6
