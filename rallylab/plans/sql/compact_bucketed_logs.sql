WITH stored AS (
    SELECT 'frames' AS log, match_id, seq, '' AS side FROM frames
    UNION ALL SELECT 'actions', match_id, seq, side FROM actions
    UNION ALL SELECT 'key_presses', match_id, seq, side FROM key_presses
)
SELECT log, match_id, count(*) AS rows_before, count(DISTINCT (seq, side)) AS rows_after
FROM stored
GROUP BY log, match_id
