WITH counted AS (
    SELECT *, (SELECT count(*) FROM contact_events c
        WHERE c.match_id = r.match_id AND c.round_no = r.round_no AND is_return) AS return_count
    FROM summarize_rounds r JOIN logged_matches USING (match_id)
    WHERE complete
)
SELECT difficulty, (row_number() OVER w)::INT AS place, match_id, round_no, return_count, round_length, outcome,
    first_seq, last_seq, agent_1p, agent_2p
FROM counted
WINDOW w AS (PARTITION BY difficulty ORDER BY return_count DESC, round_length DESC, match_id, round_no)
QUALIFY place <= 10
