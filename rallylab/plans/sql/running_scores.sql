WITH totals AS (
    SELECT match_id, round_no, round_length, outcome,
        (count(*) FILTER (outcome <> 'GAME_2P_WIN') OVER w)::INT AS score_1p,
        (count(*) FILTER (outcome <> 'GAME_1P_WIN') OVER w)::INT AS score_2p
    FROM summarize_rounds
    WHERE complete
    WINDOW w AS (PARTITION BY match_id ORDER BY round_no)
), marked AS (
    SELECT t.*, game_over_score IN (score_1p, score_2p) AS match_end
    FROM totals t JOIN logged_matches USING (match_id)
)
SELECT * FROM marked
QUALIFY round_no <= coalesce(min(round_no) FILTER (match_end) OVER (PARTITION BY match_id), round_no)
