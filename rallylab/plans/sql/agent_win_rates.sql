SELECT agent, coalesce(r.side, 'BOTH') AS side, count(*) AS played, count(*) FILTER (won) AS wins,
    count(*) FILTER (score = opponent_score) AS draws, count(*) FILTER (score < opponent_score) AS losses,
    wins / played AS win_rate, win_rate > 0.5 AS above_half
FROM agent_results r
GROUP BY GROUPING SETS ((agent, r.side), (agent))
