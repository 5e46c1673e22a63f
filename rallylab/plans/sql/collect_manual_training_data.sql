SELECT f.*, side, action
FROM (SELECT DISTINCT * FROM frames) f JOIN label_key_presses USING (match_id, seq)
WHERE status = 'GAME_ALIVE'
