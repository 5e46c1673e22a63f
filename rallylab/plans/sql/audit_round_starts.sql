WITH checks AS (
    SELECT match_id, seq, unnest(['court_reset', 'ball_on_paddle', 'ball_at_rest', 'served_in_time']) AS rule_name,
        unnest([
            CASE WHEN frame = 0 THEN platform_1p_x = 80 AND platform_2p_x = 80 AND NOT ball_served END,
            CASE WHEN NOT ball_served THEN ball_y = if(serving_side = '1P', 410, 80)
                AND ball_x = if(serving_side = '1P', platform_1p_x, platform_2p_x)::BIGINT + 15 END,
            CASE WHEN NOT ball_served THEN ball_vx = 0 AND ball_vy = 0 END,
            CASE WHEN NOT ball_served THEN frame < 150 END
        ]) AS ok
    FROM unique_frames
    WHERE frame = 0 OR NOT ball_served
)
SELECT match_id, rule_name, count(ok) AS checked, count(*) FILTER (NOT ok) AS violations,
    min(seq) FILTER (NOT ok) AS first_violation_seq
FROM checks
GROUP BY match_id, rule_name
