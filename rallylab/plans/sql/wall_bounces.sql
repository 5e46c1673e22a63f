SELECT match_id, seq, round_no, wall, ball_y, in_vx, in_vy, ball_vx AS out_vx
FROM flight_steps
WHERE wall IS NOT NULL AND ivx * ball_vx < 0
