-- Every frame once, with the settings of its match and their defaults.
SELECT f.*,
    coalesce(m.difficulty, 'NORMAL') AS difficulty, coalesce(m.game_over_score, 3) AS game_over_score,
    coalesce(m.init_vel, 7) AS init_vel, coalesce(m.fps, 60) AS fps, m.agent_1p, m.agent_2p
FROM (SELECT DISTINCT * FROM frames) f
LEFT JOIN match_settings m USING (match_id)
