SELECT match_id, seq, side, coalesce(action, 'RESET') AS action
FROM side_frames LEFT JOIN collect_rule_training_data USING (match_id, seq, side)
