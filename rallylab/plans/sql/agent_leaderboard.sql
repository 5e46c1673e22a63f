WITH bounds AS (
    SELECT difficulty, agent, count(*) AS played, count(*) FILTER (won) AS wins, wins / played AS win_rate,
        (wins + 1.96 ^ 2 / 2 - 1.96 * sqrt(wins * (played - wins) / played + 1.96 ^ 2 / 4))
            / (played + 1.96 ^ 2) AS lower_bound
    FROM agent_results
    WHERE agent <> opponent
    GROUP BY difficulty, agent
)
SELECT difficulty, (row_number() OVER (PARTITION BY difficulty ORDER BY lower_bound DESC, agent))::INT AS place,
    agent, played, wins, win_rate, lower_bound
FROM bounds
WHERE wins > 0
QUALIFY place <= 20
