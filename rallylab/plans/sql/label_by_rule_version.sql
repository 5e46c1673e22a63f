SELECT match_id, seq, side, rule_version, CASE
        WHEN ball_y > 420 + h THEN 'GAME_2P_WIN'
        WHEN ball_y < 60 THEN 'GAME_1P_WIN'
        WHEN ball_vx NOT BETWEEN -40 AND 40 AND ball_vy NOT BETWEEN -40 AND 40 THEN 'GAME_DRAW'
        ELSE 'GAME_ALIVE' END AS expected_status,
    pred_landing_x, CASE
        WHEN expected_status <> 'GAME_ALIVE' THEN 'RESET'
        WHEN NOT ball_served THEN if(side = serving_side, if(ball_x >= 95, 'SERVE_TO_LEFT', 'SERVE_TO_RIGHT'), 'NONE')
        WHEN pred_landing_x - platform_x - w // 2 < -5 THEN 'MOVE_LEFT'
        WHEN pred_landing_x - platform_x - w // 2 > 5 THEN 'MOVE_RIGHT'
        ELSE 'NONE' END AS action
FROM side_frames JOIN match_releases USING (match_id)
