SELECT match_id, seq, frame, ts AS silent_since, lead(ts) OVER w AS resumed_at,
    epoch_us(lead(ts) OVER w) - epoch_us(ts) AS silence_us
FROM unique_frames
WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY match_id ORDER BY ts, seq)
QUALIFY status = 'GAME_ALIVE' AND (resumed_at IS NULL OR silence_us > 1000000)
