SELECT match_id, seq, round_no, round_start, frame, status FROM round_frames
