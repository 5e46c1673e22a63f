WITH slow AS (
    SELECT *, seq - row_number() OVER (PARTITION BY match_id ORDER BY seq) AS spell
    FROM frame_intervals
    WHERE interval_us::HUGEINT * fps > 1500000
)
SELECT match_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS slow_frames,
    sum(interval_us)::BIGINT AS duration_us, max(interval_us) AS worst_us, arg_min(previous_ts, seq) AS began_at
FROM slow
GROUP BY match_id, spell
