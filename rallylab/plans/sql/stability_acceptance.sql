WITH trials AS (
    SELECT match_id, count(*) AS frame_count, count(*) FILTER (expected_status = 'GAME_DRAW') AS draws_due,
        count(*) FILTER ((status = 'GAME_DRAW') <> (expected_status = 'GAME_DRAW')) AS draws_wrong
    FROM judged_frames
    WHERE difficulty = 'HARD' AND init_vel = 7 AND fps = 60
    GROUP BY match_id
), counted AS (
    SELECT match_id, frame_count, frame_rate, slow,
        (SELECT count(*) FROM summarize_rounds r WHERE r.match_id = t.match_id AND NOT complete) AS broken_rounds,
        (SELECT count(*) FROM speedup_events s WHERE s.match_id = t.match_id) AS speedups_due,
        (SELECT count(*) FROM speedup_events s WHERE s.match_id = t.match_id AND NOT ok) AS speedups_wrong,
        draws_due, draws_wrong
    FROM trials t JOIN match_frame_rate USING (match_id)
)
SELECT *, coalesce(NOT slow AND broken_rounds = 0 AND speedups_wrong = 0 AND draws_wrong = 0, false) AS passed
FROM counted
