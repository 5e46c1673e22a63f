SELECT CASE grouping(difficulty, init_vel) WHEN 0 THEN 'setting' WHEN 1 THEN 'difficulty' ELSE 'total' END AS grain,
    difficulty, init_vel, count(*) AS rounds, count(*) FILTER (outcome = 'GAME_DRAW') AS draws,
    avg(round_length) AS mean_length, median(round_length::DOUBLE) AS median_length, max(round_length) AS max_length
FROM running_scores JOIN logged_matches USING (match_id)
GROUP BY ROLLUP (difficulty, init_vel)
HAVING count(*) > 0
