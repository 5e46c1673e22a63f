SELECT f.*, side, action
FROM (SELECT DISTINCT * FROM frames) f JOIN normalize_commands USING (match_id, seq)
WHERE status = 'GAME_ALIVE' AND side IN ('1P', '2P')
