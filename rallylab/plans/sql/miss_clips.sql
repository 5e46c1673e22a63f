SELECT f.match_id, f.seq, round_no, f.side, if(f.side = '1P', agent_1p, agent_2p) AS agent,
    (round_length::BIGINT - frame)::INT AS frames_left, ball_x, ball_y, platform_x, pred_landing_x, action
FROM side_frames f
JOIN summarize_rounds r ON r.match_id = f.match_id AND f.seq BETWEEN first_seq AND last_seq
LEFT JOIN normalize_commands c ON c.match_id = f.match_id AND c.seq = f.seq AND c.side = f.side
WHERE outcome = if(f.side = '1P', 'GAME_2P_WIN', 'GAME_1P_WIN') AND round_length::BIGINT - frame BETWEEN 0 AND 30
