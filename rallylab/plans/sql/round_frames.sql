-- Every frame with its round's number and serve frame.
WITH starts AS (
    SELECT *, coalesce(lag(status) OVER w <> 'GAME_ALIVE' OR frame <= lag(frame) OVER w, true) AS round_start
    FROM unique_frames
    WINDOW w AS (PARTITION BY match_id ORDER BY seq)
), numbered AS (
    SELECT *, (sum(round_start::INT) OVER (PARTITION BY match_id ORDER BY seq))::INT AS round_no FROM starts
)
SELECT *, min(frame) FILTER (ball_served) OVER (PARTITION BY match_id, round_no) AS serve_frame FROM numbered
