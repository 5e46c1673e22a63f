-- Frames in which the ball flies towards the line that it then reaches first.
WITH ahead AS (
    SELECT match_id, seq, min(seq) FILTER (ball_y >= 410 OR ball_y <= 80) OVER later AS arrival_seq
    FROM round_frames
    WINDOW later AS (PARTITION BY match_id, round_no ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT f.match_id, f.difficulty, f.side, a.frame::BIGINT - f.frame AS frames_left,
    abs(f.pred_landing_x - a.ball_x) AS miss
FROM side_frames f
JOIN ahead USING (match_id, seq)
JOIN unique_frames a ON a.match_id = f.match_id AND a.seq = arrival_seq
WHERE f.ball_served AND f.status = 'GAME_ALIVE' AND f.ball_y > 80 AND f.ball_y < 410
    AND if(f.side = '1P', f.ball_vy > 0 AND a.ball_y >= 410, f.ball_vy < 0 AND a.ball_y <= 80)
