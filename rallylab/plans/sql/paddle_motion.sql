WITH sides AS (
    SELECT match_id, seq, round_no, unnest(['1P', '2P']) AS side,
        unnest([platform_1p_x, platform_2p_x])::BIGINT AS x, unnest([p.platform_1p_x, p.platform_2p_x]) AS was
    FROM frame_steps
)
SELECT s.match_id, s.seq, s.side, round_no, try_cast(x - was AS INT) AS step, CASE
        WHEN action IS NULL THEN NULL
        WHEN action = 'MOVE_LEFT' AND was > 0 THEN -5
        WHEN action = 'MOVE_RIGHT' AND was < 160 THEN 5
        ELSE 0 END AS expected_step,
    x - was = expected_step AS ok,
    (sum(abs(x - was)) OVER (PARTITION BY s.match_id, round_no, s.side ORDER BY s.seq))::BIGINT AS distance
FROM sides s
LEFT JOIN normalize_commands r ON r.match_id = s.match_id AND r.seq = s.seq - 1 AND r.side = s.side
