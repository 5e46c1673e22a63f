-- Timed frames whose previous seq is logged and timed too.
SELECT f.*, p.ts AS previous_ts, epoch_us(f.ts) - epoch_us(p.ts) AS interval_us
FROM unique_frames f
JOIN unique_frames p ON p.match_id = f.match_id AND p.seq = f.seq - 1
WHERE interval_us IS NOT NULL
