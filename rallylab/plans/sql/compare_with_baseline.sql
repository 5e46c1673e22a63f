WITH figures AS (
    SELECT difficulty,
        max(mean_round_length) FILTER (agent = 'rf') AS candidate_round_length,
        max(mean_round_length) FILTER (agent = 'rule') AS baseline_round_length,
        candidate_round_length - baseline_round_length AS round_length_diff,
        max(misses_per_round) FILTER (agent = 'rf') AS candidate_miss_rate,
        max(misses_per_round) FILTER (agent = 'rule') AS baseline_miss_rate,
        candidate_miss_rate - baseline_miss_rate AS miss_rate_diff
    FROM evaluate_agents
    WHERE agent IN ('rf', 'rule')
    GROUP BY difficulty
), met AS (
    SELECT difficulty, count(*) AS played, count(*) FILTER (winner = side) AS won
    FROM score_matches JOIN side_agents USING (match_id, side)
    WHERE agent = 'rf' AND opponent = 'rule'
    GROUP BY difficulty
)
SELECT f.*, coalesce(played, 0) AS duels, coalesce(won, 0) AS duel_wins, won / played AS duel_win_rate,
    round_length_diff > 0 AS longer_rounds, miss_rate_diff < 0 AS fewer_misses, duel_win_rate > 0.5 AS wins_majority,
    coalesce(longer_rounds AND fewer_misses AND wins_majority, false) AS accepted
FROM figures f LEFT JOIN met USING (difficulty)
