SELECT agent, difficulty, count(*) AS rounds, sum(round_length)::BIGINT AS total_frames,
    total_frames / rounds AS mean_round_length,
    count(*) FILTER (outcome = if(side = '1P', 'GAME_2P_WIN', 'GAME_1P_WIN')) AS misses,
    misses / rounds AS misses_per_round, count(*) FILTER (match_end) AS finished,
    count(*) FILTER (match_end AND if(side = '1P', score_1p > score_2p, score_2p > score_1p)) AS wins,
    wins / nullif(finished, 0) AS win_rate
FROM running_scores JOIN side_agents USING (match_id)
GROUP BY agent, difficulty
