-- Frames that have a predecessor, which is the struct p.
SELECT f.*, p
FROM round_frames f
JOIN unique_frames p ON p.match_id = f.match_id AND p.seq = f.seq - 1
WHERE p.status = 'GAME_ALIVE' AND p.frame::BIGINT + 1 = f.frame
