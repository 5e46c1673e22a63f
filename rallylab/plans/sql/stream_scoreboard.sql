SELECT match_id, last_seq AS seq, s.outcome, score_1p, score_2p, match_end
FROM running_scores s JOIN summarize_rounds USING (match_id, round_no)
