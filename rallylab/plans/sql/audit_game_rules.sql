WITH checks AS (
    SELECT match_id, seq, 'status' AS rule_name, status = expected_status AS ok FROM judged_frames
    UNION ALL SELECT match_id, seq, 'serve', ok FROM serve_events
    UNION ALL SELECT match_id, seq, 'paddle', ok FROM paddle_motion
    UNION ALL SELECT match_id, seq, 'blocker', ok FROM blocker_motion
    UNION ALL SELECT match_id, seq, 'speedup', ok FROM speedup_events
    UNION ALL SELECT match_id, seq, 'slice', ok FROM classify_slices
    UNION ALL
    SELECT match_id, NULL, unnest(['serve', 'paddle', 'blocker', 'speedup', 'slice']), NULL FROM logged_matches
)
SELECT match_id, rule_name, count(ok) AS checked, count(*) FILTER (NOT ok) AS violations,
    min(seq) FILTER (NOT ok) AS first_violation_seq
FROM checks
GROUP BY match_id, rule_name
