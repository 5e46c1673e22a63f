SELECT match_id, seq, status, expected_status, ball_y, ball_vx, ball_vy
FROM judged_frames
WHERE status <> expected_status
