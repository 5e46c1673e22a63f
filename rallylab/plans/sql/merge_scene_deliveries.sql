WITH logged AS (
    SELECT DISTINCT * FROM frames
), same AS (
    SELECT * EXCLUDE (line_id) FROM ingest_scene_logs INTERSECT SELECT * FROM logged
)
SELECT n.*, CASE WHEN l.seq IS NULL THEN 'inserted' WHEN s.seq IS NULL THEN 'updated' ELSE 'unchanged' END AS change
FROM ingest_scene_logs n LEFT JOIN logged l USING (match_id, seq) LEFT JOIN same s USING (match_id, seq)
UNION ALL
SELECT *, NULL, 'unchanged' FROM logged ANTI JOIN ingest_scene_logs USING (match_id, seq)
