-- The version of the sample rules for every match that has frames, with the width and height of its paddles.
SELECT match_id, if(started_at < TIMESTAMPTZ '2025-03-17 00:00:00+00', 'earlier', 'current') AS rule_version,
    if(rule_version = 'earlier', 50, 40) AS w, if(rule_version = 'earlier', 30, 10) AS h
FROM logged_matches LEFT JOIN match_settings USING (match_id)
