WITH hits AS (
    SELECT match_id, seq, round_no, 'SERVE' AS kind, server AS hitter FROM serve_events
    UNION ALL SELECT match_id, seq, round_no, 'RETURN', hit_object FROM contact_events WHERE is_return
), linked AS (
    SELECT match_id, seq, round_no, (row_number() OVER w)::INT AS shot_no, kind, hitter,
        try_cast(abs(ball_vy::BIGINT) AS INT) AS speed, coalesce(lead(seq) OVER w, last_seq) AS end_seq, CASE
            WHEN lead(hitter) OVER w <> hitter THEN 'RETURNED'
            WHEN lead(hitter) OVER w = hitter THEN 'REBOUND'
            WHEN outcome = 'GAME_' || hitter || '_WIN' THEN 'WON'
            WHEN outcome = 'GAME_DRAW' THEN 'DRAW'
            WHEN complete THEN 'LOST'
            ELSE 'OPEN' END AS shot_result
    FROM hits JOIN unique_frames USING (match_id, seq) JOIN summarize_rounds USING (match_id, round_no)
    WINDOW w AS (PARTITION BY match_id, round_no ORDER BY seq)
)
SELECT *,
    (SELECT count(*) FROM wall_bounces b
        WHERE b.match_id = s.match_id AND b.seq > s.seq AND b.seq <= s.end_seq) AS wall_hits,
    (SELECT count(*) FROM contact_events c
        WHERE c.match_id = s.match_id AND c.seq > s.seq AND c.seq <= s.end_seq
            AND hit_object = 'BLOCKER') AS blocker_hits
FROM linked s
