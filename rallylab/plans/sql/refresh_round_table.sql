WITH starts AS (
    SELECT *, coalesce(lag(status) OVER w <> 'GAME_ALIVE' OR frame <= lag(frame) OVER w, true) AS round_start
    FROM merge_scene_deliveries
    WINDOW w AS (PARTITION BY match_id ORDER BY seq)
), numbered AS (
    SELECT *, (sum(round_start::INT) OVER (PARTITION BY match_id ORDER BY seq))::INT AS round_no FROM starts
), refreshed AS (
    SELECT match_id, round_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS logged_frames,
        max(frame) AS round_length, arg_min(serving_side, seq) AS server,
        min(frame) FILTER (ball_served) AS serve_frame, arg_max(status, seq) AS outcome,
        arg_max(ball_vx, seq) AS final_vx, arg_max(ball_vy, seq) AS final_vy
    FROM numbered
    GROUP BY match_id, round_no
), same AS (
    SELECT * FROM refreshed INTERSECT SELECT * EXCLUDE (complete) FROM summarize_rounds
)
SELECT match_id, round_no, CASE
        WHEN b.first_seq IS NULL THEN 'inserted' WHEN a.first_seq IS NULL THEN 'deleted'
        WHEN s.first_seq IS NULL THEN 'updated' ELSE 'unchanged' END AS change,
    a.first_seq, a.last_seq, a.logged_frames, a.round_length, a.serve_frame, a.outcome
FROM refreshed a FULL JOIN summarize_rounds b USING (match_id, round_no) LEFT JOIN same s USING (match_id, round_no)
