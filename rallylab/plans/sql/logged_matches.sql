-- The settings of every match that has frames.
SELECT DISTINCT match_id, difficulty, game_over_score, init_vel, fps, agent_1p, agent_2p
FROM unique_frames
