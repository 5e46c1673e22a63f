-- The sample releases differ only in the size of paddles, which no check of a movement depends on.
SELECT * FROM stream_rule_alerts WHERE rule_name <> 'status'
UNION ALL
SELECT match_id, seq, 'status', frame
FROM unique_frames JOIN label_by_rule_version USING (match_id, seq)
WHERE side = '1P' AND status <> expected_status
