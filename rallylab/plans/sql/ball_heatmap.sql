SELECT difficulty, ball_x // 10 * 10 AS cell_x, ball_y // 10 * 10 AS cell_y, count(*) AS frame_count,
    count(DISTINCT match_id) AS match_count, count(*) / sum(count(*)) OVER (PARTITION BY difficulty) AS share,
    avg(abs(ball_vy::BIGINT)) AS mean_speed
FROM unique_frames
WHERE status = 'GAME_ALIVE' AND ball_served AND ball_x BETWEEN 0 AND 199 AND ball_y BETWEEN 0 AND 499
GROUP BY difficulty, cell_x, cell_y
