SELECT difficulty, side, try_cast(frames_left // 10 * 10 AS INT) AS lead_band, count(*) AS approaches,
    avg(miss) AS mean_error, max(miss) AS max_error, count(*) FILTER (miss <= 20) AS within_paddle
FROM landed_approaches
GROUP BY difficulty, side, lead_band
