WITH legal AS (
    SELECT 'blocker_spawn' AS choice, unnest(range(-400, -219, 20))::VARCHAR AS outcome
    UNION ALL SELECT 'blocker_direction', unnest(['LEFT', 'RIGHT'])
    UNION ALL SELECT 'forced_serve', unnest(['LEFT', 'RIGHT'])
), seen AS (
    SELECT if(frame = 0, 'blocker_spawn', 'blocker_direction') AS choice, CASE
        WHEN blocker_y <> 240 THEN NULL
        WHEN frame = 0 THEN blocker_x::VARCHAR
        WHEN blocker_x = 5 THEN 'LEFT' WHEN blocker_x = 0 THEN 'RIGHT' END AS outcome
    FROM unique_frames
    WHERE difficulty = 'HARD' AND frame IN (0, 2) AND blocker_x IS NOT NULL AND blocker_y IS NOT NULL
    UNION ALL
    SELECT 'forced_serve', CASE WHEN ball_vx < 0 THEN 'LEFT' WHEN ball_vx > 0 THEN 'RIGHT' END
    FROM audit_serve_commands
    WHERE verdict = 'FORCED'
), counted AS (
    SELECT choice, outcome, sum(n)::BIGINT AS observed FROM (
        SELECT s.choice, coalesce(l.outcome, 'ILLEGAL') AS outcome, 1 AS n
        FROM seen s LEFT JOIN legal l ON l.choice = s.choice AND l.outcome = s.outcome
        UNION ALL SELECT choice, unnest([outcome, 'ILLEGAL']), 0 FROM legal
    ) GROUP BY ALL
), even AS (
    SELECT *, if(outcome = 'ILLEGAL', 0, avg(observed) FILTER (outcome <> 'ILLEGAL') OVER (PARTITION BY choice))
        AS expected
    FROM counted
)
SELECT *, sum((observed - expected) ^ 2 / nullif(expected, 0)) OVER (PARTITION BY choice) AS chi_square,
    chi_square > if(choice = 'blocker_spawn', 27.877, 10.828) AS biased
FROM even
