SELECT match_id, seq, 'status' AS rule_name, frame FROM judged_frames WHERE status <> expected_status
UNION ALL
SELECT match_id, seq, 'ball_speed', frame FROM frame_steps
WHERE p.ball_served AND abs(ball_vy::BIGINT) - abs(p.ball_vy::BIGINT) NOT IN (0, 1)
UNION ALL
SELECT match_id, seq, 'paddle_step', frame FROM frame_steps
WHERE platform_1p_x::BIGINT - p.platform_1p_x NOT IN (-5, 0, 5)
    OR platform_2p_x::BIGINT - p.platform_2p_x NOT IN (-5, 0, 5)
UNION ALL
SELECT match_id, seq, 'blocker_step', frame FROM frame_steps
WHERE difficulty = 'HARD' AND frame >= 3 AND blocker_x::BIGINT - p.blocker_x NOT IN (-5, 5)
