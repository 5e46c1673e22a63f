WITH ends AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY match_id ORDER BY ts) + INTERVAL 1 HOUR, false) AS after_idle
    FROM unique_frames
    WHERE ts IS NOT NULL AND status IN ('GAME_1P_WIN', 'GAME_2P_WIN', 'GAME_DRAW')
), spells AS (
    SELECT *, sum(after_idle::INT) OVER (PARTITION BY match_id ORDER BY ts) AS spell FROM ends
), totals AS (
    SELECT *, (count(*) FILTER (status <> 'GAME_2P_WIN') OVER w)::INT AS score_1p,
        (count(*) FILTER (status <> 'GAME_1P_WIN') OVER w)::INT AS score_2p
    FROM spells
    WINDOW w AS (PARTITION BY match_id, spell ORDER BY seq)
)
SELECT match_id, seq, status AS outcome, score_1p, score_2p, game_over_score IN (score_1p, score_2p) AS match_end
FROM totals
QUALIFY seq <= coalesce(min(seq) FILTER (match_end) OVER (PARTITION BY match_id, spell), seq)
