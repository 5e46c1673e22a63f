WITH numbered AS (
    SELECT *, seq - row_number() OVER (PARTITION BY match_id, side, action ORDER BY seq) AS run
    FROM normalize_commands JOIN side_agents USING (match_id, side)
), held AS (
    SELECT match_id, side, agent, action, count(*) AS size, max(seq) AS last_seq
    FROM numbered
    GROUP BY match_id, side, agent, action, run
)
SELECT agent, h.action, count(*) AS runs, sum(size)::BIGINT AS replies, replies / runs AS mean_length,
    max(size) AS max_length,
    count(*) FILTER (h.action LIKE 'MOVE%' AND n.action LIKE 'MOVE%' AND n.action <> h.action) AS reversals
FROM held h LEFT JOIN normalize_commands n ON n.match_id = h.match_id AND n.side = h.side AND n.seq = h.last_seq + 1
GROUP BY agent, h.action
