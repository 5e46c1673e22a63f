SELECT match_id, count(ts) AS timed_frames, epoch_us(max(ts)) - epoch_us(min(ts)) AS elapsed_us,
    (timed_frames - 1) * 1e6 / nullif(elapsed_us, 0) AS frame_rate, fps AS target_fps, frame_rate < 0.9 * fps AS slow
FROM unique_frames
GROUP BY match_id, fps
