SELECT match_id, round_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS logged_frames,
    max(frame) AS round_length, arg_min(serving_side, seq) AS server, min(serve_frame) AS serve_frame,
    arg_max(status, seq) AS outcome, arg_max(ball_vx, seq) AS final_vx, arg_max(ball_vy, seq) AS final_vy,
    outcome IN ('GAME_1P_WIN', 'GAME_2P_WIN', 'GAME_DRAW') AS complete
FROM round_frames
GROUP BY match_id, round_no
