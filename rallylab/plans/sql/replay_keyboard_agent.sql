WITH commands AS (
    SELECT match_id, seq, side, round_no, if(status = 'GAME_ALIVE', k.action, 'RESET') AS action,
        if(side = '1P', platform_1p_x, platform_2p_x) AS x
    FROM label_key_presses k JOIN round_frames USING (match_id, seq)
), expected AS (
    SELECT * EXCLUDE (x),
        CASE WHEN action = 'MOVE_LEFT' AND x > 0 THEN -5 WHEN action = 'MOVE_RIGHT' AND x < 160 THEN 5 ELSE 0 END
            AS expected_step
    FROM commands
)
SELECT e.*, m.step, if(m.seq IS NULL, NULL, m.step IS NOT DISTINCT FROM e.expected_step) AS obeyed
FROM expected e LEFT JOIN paddle_motion m ON m.match_id = e.match_id AND m.seq = e.seq + 1 AND m.side = e.side
