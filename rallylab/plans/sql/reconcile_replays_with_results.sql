WITH screens AS (
    SELECT match_id, seq AS last_seq, frame AS replay_frame, score_1p AS replay_score_1p, score_2p AS replay_score_2p
    FROM ingest_replays
    QUALIFY seq = max(seq) OVER (PARTITION BY match_id)
)
SELECT s.*, frame_used, score AS reported_score_1p, opponent_score AS reported_score_2p, CASE
    WHEN doc_id IS NULL THEN 'NO_RESULT'
    WHEN replay_score_1p IS NULL OR replay_score_2p IS NULL THEN 'UNREADABLE'
    WHEN replay_score_1p <> score OR replay_score_2p <> opponent_score THEN 'SCORE_DIFFERS'
    WHEN frame_used <> replay_frame THEN 'FRAME_DIFFERS'
    ELSE 'AGREES' END AS verdict
FROM screens s LEFT JOIN ingest_result_documents d ON d.match_id = s.match_id AND d.side = '1P'
