WITH per_match AS (
    SELECT agent, side,
        (SELECT count(*) FROM summarize_rounds r WHERE r.match_id = a.match_id AND complete) AS finished,
        (SELECT count(*) FROM serve_events s WHERE s.match_id = a.match_id AND server = a.side AND NOT forced) AS own,
        (SELECT count(*) FROM serve_events s WHERE s.match_id = a.match_id AND server = a.side AND forced) AS late,
        (SELECT count(*) FROM paddle_motion m
            WHERE m.match_id = a.match_id AND m.side = a.side AND step IS DISTINCT FROM 0) AS moved
    FROM side_agents a
    WHERE match_id IN (SELECT match_id FROM frames)
)
SELECT agent, side, count(*) AS match_count, sum(finished)::BIGINT AS complete_rounds, sum(own)::BIGINT AS own_serves,
    sum(late)::BIGINT AS forced_serves, sum(moved)::BIGINT AS moves,
    own_serves > 0 AND moves > 0 AND complete_rounds >= 2 AS passed
FROM per_match
GROUP BY agent, side
