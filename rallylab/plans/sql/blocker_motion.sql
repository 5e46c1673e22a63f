WITH moves AS (
    SELECT match_id, seq, frame, blocker_x, blocker_x::BIGINT - p.blocker_x AS step
    FROM frame_steps
    WHERE difficulty = 'HARD' AND frame >= 2 AND step IS NOT NULL
)
SELECT m.match_id, m.seq, m.frame, m.blocker_x, try_cast(m.step AS INT) AS step,
    CASE WHEN m.step < 0 THEN 'LEFT' WHEN m.step > 0 THEN 'RIGHT' ELSE 'STILL' END AS direction,
    m.step <> 0 AND m.blocker_x IN (0, 170) AS turns,
    m.blocker_x BETWEEN 0 AND 170
        AND (abs(m.step) = 5 OR (m.step = 0 AND m.blocker_x = 0 AND m.frame = 2))
        AND coalesce(sign(m.step) * sign(b.step) >= 0 OR b.blocker_x IN (0, 170), true) AS ok
FROM moves m LEFT JOIN moves b ON b.match_id = m.match_id AND b.seq = m.seq - 1
