WITH fits AS (
    SELECT measured_rules.*, rule_version AS dated_version, version AS played_version,
        version <> rule_version AS misdated,
        list_filter([
            if(centred_ball_offset <> ball_offset, 'centred_ball_offset', NULL),
            if(paddle_height <> height, 'paddle_height', NULL),
            if(ball_size <> 10, 'ball_size', NULL),
            if(paddle_y_1p <> 420, 'paddle_y_1p', NULL),
            if(paddle_y_2p <> 70, 'paddle_y_2p', NULL),
            if(paddle_speed <> 5, 'paddle_speed', NULL),
            if(blocker_speed <> 5, 'blocker_speed', NULL)
        ], lambda name: name IS NOT NULL) AS departures
    FROM measured_rules JOIN match_releases USING (match_id),
        (VALUES ('earlier', 20, 30), ('current', 15, 10)) versions(version, ball_offset, height)
)
SELECT * EXCLUDE (departures), coalesce(array_to_string(departures, ','), '') AS unexplained
FROM fits
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY len(departures), misdated) = 1
