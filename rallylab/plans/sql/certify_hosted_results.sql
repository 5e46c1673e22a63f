WITH hosted AS (SELECT match_id FROM result_docs UNION SELECT match_id FROM replays)
SELECT h.match_id, a.doc_id, a.score AS score_1p, b.score AS score_2p, a.frame_used, r.verdict AS replay_verdict, CASE
    WHEN a.doc_id IS NULL THEN 'NO_RESULT'
    WHEN s.valid IS NOT TRUE THEN 'BAD_SETTINGS'
    WHEN greatest(a.score, b.score) <> game_over_score THEN 'OFF_TARGET'
    WHEN NOT (a.consistent AND b.consistent) THEN 'BAD_RANKS'
    WHEN a.frame_used IS NULL OR a.ball_vx IS NULL OR a.ball_vy IS NULL THEN 'INCOMPLETE'
    WHEN list_filter(range(1, 151), lambda serve: serve < a.frame_used
        AND abs(a.ball_vy::BIGINT) = init_vel + (a.frame_used - serve) // 100) = [] THEN 'BAD_SPEED'
    WHEN a.score = b.score AND least(abs(a.ball_vx::BIGINT), abs(a.ball_vy::BIGINT)) <= 40 THEN 'BAD_DRAW'
    WHEN r.verdict IN ('SCORE_DIFFERS', 'FRAME_DIFFERS') THEN 'REPLAY_DIFFERS'
    ELSE 'CERTIFIED' END AS verdict
FROM hosted h
LEFT JOIN ingest_result_documents a ON a.match_id = h.match_id AND a.side = '1P'
LEFT JOIN ingest_result_documents b ON b.match_id = h.match_id AND b.side = '2P'
LEFT JOIN validate_match_settings s ON s.match_id = h.match_id
LEFT JOIN reconcile_replays_with_results r ON r.match_id = h.match_id
