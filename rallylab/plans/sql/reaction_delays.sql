WITH delays AS (
    SELECT agent, (SELECT min(m.seq) FROM paddle_motion m
        WHERE m.match_id = s.match_id AND m.round_no = s.round_no AND m.side = a.side AND step IS DISTINCT FROM 0
            AND m.seq > s.seq AND m.seq <= s.end_seq) - s.seq AS delay
    FROM rally_shots s JOIN side_agents a ON a.match_id = s.match_id AND a.side <> s.hitter
)
SELECT agent, count(*) AS shots, count(delay) AS reactions, avg(delay) AS mean_delay,
    median(delay::DOUBLE) AS median_delay, max(delay) AS max_delay
FROM delays
GROUP BY agent
