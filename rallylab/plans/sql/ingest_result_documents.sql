WITH newest AS (
    SELECT * FROM result_docs
    WHERE status = 'FINISH' AND len(attachment) = 2 AND attachment[1].score >= 0 AND attachment[2].score >= 0
        AND attachment[1].player_num || '/' || attachment[2].player_num IN ('1P/2P', '2P/1P')
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY match_id)
), entries AS (
    SELECT *, unnest(attachment) AS e, unnest(list_reverse(attachment)) AS o FROM newest
)
SELECT match_id, e.player_num AS side, doc_id, ended_at, frame_used, e.score AS score, o.score AS opponent_score,
    e.rank AS player_rank, e.status AS player_status, coalesce(CASE
        WHEN e.score > o.score THEN e.rank = 1 AND e.status = 'GAME_PASS'
        WHEN e.score < o.score THEN e.rank = 2 AND e.status = 'GAME_OVER'
        ELSE e.rank = 1 AND e.status = 'GAME_DRAW' END, false) AS consistent,
    e.ball_speed[1] AS ball_vx, e.ball_speed[2] AS ball_vy
FROM entries
