WITH holes AS (
    SELECT match_id, lag(seq, 1, -1) OVER w + 1 AS first_missing, seq - 1 AS last_missing,
        last_missing - first_missing + 1 AS missing_frames,
        coalesce(lag(status) OVER w <> 'GAME_ALIVE' OR frame <= lag(frame) OVER w, true) AS crosses_round
    FROM unique_frames
    WHERE seq >= 0
    WINDOW w AS (PARTITION BY match_id ORDER BY seq)
)
SELECT *, (SELECT count(*) FROM ingest_scene_logs l
    WHERE l.match_id = h.match_id AND l.seq BETWEEN first_missing AND last_missing) AS recoverable
FROM holes h
WHERE missing_frames > 0
