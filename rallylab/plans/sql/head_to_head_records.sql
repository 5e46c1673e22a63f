SELECT agent, opponent, count(*) AS played, count(*) FILTER (won) AS wins,
    count(*) FILTER (score = opponent_score) AS draws, count(*) FILTER (score < opponent_score) AS losses,
    sum(score)::BIGINT AS points_for, sum(opponent_score)::BIGINT AS points_against, wins / played AS win_rate,
    max(ended_at) AS last_played
FROM agent_results
WHERE agent <> opponent
GROUP BY agent, opponent
