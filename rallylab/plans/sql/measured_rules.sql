-- Per match, the commonest value that its frames show of each rule.
WITH evidence AS (
    SELECT match_id, 'centred_ball_offset' AS rule,
        ball_x::BIGINT - if(serving_side = '1P', platform_1p_x, platform_2p_x) AS value
    FROM unique_frames WHERE NOT ball_served AND serving_side IN ('1P', '2P')
    UNION ALL
    SELECT match_id, 'paddle_height', ball_y::BIGINT - platform_2p_y
    FROM unique_frames WHERE NOT ball_served AND serving_side = '2P'
    UNION ALL
    SELECT match_id, 'ball_size', platform_1p_y::BIGINT - ball_y
    FROM unique_frames WHERE NOT ball_served AND serving_side = '1P'
    UNION ALL
    SELECT match_id, unnest(['paddle_y_1p', 'paddle_y_2p']), unnest([platform_1p_y, platform_2p_y]) FROM unique_frames
    UNION ALL
    SELECT match_id, 'paddle_speed', abs(coalesce(
        nullif(platform_1p_x::BIGINT - p.platform_1p_x, 0), nullif(platform_2p_x::BIGINT - p.platform_2p_x, 0)))
    FROM frame_steps
    UNION ALL
    SELECT match_id, 'blocker_speed', abs(nullif(blocker_x::BIGINT - p.blocker_x, 0)) FROM frame_steps WHERE frame >= 3
), commonest AS (
    SELECT match_id, rule, value FROM evidence WHERE value IS NOT NULL
    GROUP BY match_id, rule, value
    QUALIFY row_number() OVER (PARTITION BY match_id, rule ORDER BY count(*) DESC, value) = 1
)
SELECT * FROM commonest PIVOT (min(value) FOR rule IN (
    'centred_ball_offset', 'paddle_height', 'ball_size', 'paddle_y_1p', 'paddle_y_2p', 'paddle_speed', 'blocker_speed'))
