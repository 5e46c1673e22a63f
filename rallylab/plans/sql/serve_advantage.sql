WITH first_serves AS (
    SELECT * FROM serve_events QUALIFY seq = min(seq) OVER (PARTITION BY match_id, round_no)
)
SELECT difficulty, s.server, direction, forced, count(*) AS rounds,
    count(*) FILTER (outcome = 'GAME_' || s.server || '_WIN') AS server_wins,
    count(*) FILTER (outcome NOT IN ('GAME_' || s.server || '_WIN', 'GAME_DRAW')) AS receiver_wins,
    count(*) FILTER (outcome = 'GAME_DRAW') AS draws, count(*) FILTER (shot_result = 'WON') AS aces,
    server_wins / rounds AS server_win_rate, avg(wait_frames) AS mean_wait
FROM first_serves s
JOIN rally_shots USING (match_id, round_no, seq)
JOIN summarize_rounds USING (match_id, round_no)
JOIN logged_matches USING (match_id)
WHERE complete
GROUP BY difficulty, s.server, direction, forced
