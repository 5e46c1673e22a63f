WITH timed AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY match_id ORDER BY ts) + INTERVAL 60 SECOND, false) AS after_gap
    FROM unique_frames
    WHERE ts IS NOT NULL
), sessions AS (
    SELECT *, sum(after_gap::INT) OVER (PARTITION BY match_id ORDER BY ts) AS session FROM timed
), totals AS (
    SELECT *, count(*) FILTER (status IN ('GAME_1P_WIN', 'GAME_DRAW')) OVER w AS one,
        count(*) FILTER (status IN ('GAME_2P_WIN', 'GAME_DRAW')) OVER w AS two,
        one + two > 0 AND game_over_score IN (one, two) AS reached
    FROM sessions
    WINDOW w AS (PARTITION BY match_id, session ORDER BY seq)
)
SELECT match_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS frame_count,
    coalesce(min(one) FILTER (reached), max(one))::INT AS score_1p,
    coalesce(min(two) FILTER (reached), max(two))::INT AS score_2p,
    if(bool_or(reached), 'FINISHED', 'ABANDONED') AS closed_as,
    CASE WHEN NOT bool_or(reached) THEN NULL WHEN score_1p > score_2p THEN '1P' WHEN score_1p < score_2p THEN '2P'
        ELSE 'No one' END AS winner
FROM totals
GROUP BY match_id, session
