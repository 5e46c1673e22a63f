SELECT match_id, to_timestamp(floor(epoch(ts) / 10) * 10) AS window_start, count(*) AS frame_count,
    (frame_count - 1) * 1e6 / nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) AS frame_rate,
    frame_rate < 0.9 * fps AS slow
FROM unique_frames
WHERE ts IS NOT NULL
GROUP BY match_id, window_start, fps
