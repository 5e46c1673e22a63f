WITH picked AS (
    SELECT match_id, seq, frame, coalesce(difficulty = 'HARD', false) AS hard,
        list_filter(object_list, lambda o: o.image_id = 'ball')[1] AS ball,
        list_filter(object_list, lambda o: o.image_id = 'board_1p')[1] AS one,
        list_filter(object_list, lambda o: o.image_id = 'board_2p')[1] AS two,
        list_filter(object_list, lambda o: o.image_id = 'obstacle')[1] AS obstacle,
        list_filter(foreground, lambda c: regexp_full_match(c.content, '1P: [0-9]{1,9}'))[1].content AS text_1p,
        list_filter(foreground, lambda c: regexp_full_match(c.content, '2P: [0-9]{1,9}'))[1].content AS text_2p,
        list_filter(foreground,
            lambda c: regexp_full_match(c.content, 'Speed: \(-?[0-9]{1,9}, -?[0-9]{1,9}\)'))[1].content AS text_speed,
        regexp_extract_all(text_speed, '-?[0-9]+')::INT[] AS v
    FROM (SELECT DISTINCT * FROM replays) LEFT JOIN match_settings USING (match_id)
)
SELECT match_id, seq, frame, CASE
        WHEN ball.y IS NULL OR v IS NULL THEN NULL
        WHEN ball.y > 430 THEN 'GAME_2P_WIN' WHEN ball.y < 60 THEN 'GAME_1P_WIN'
        WHEN abs(v[1]) > 40 AND abs(v[2]) > 40 THEN 'GAME_DRAW' ELSE 'GAME_ALIVE' END AS status,
    try(ball.x - 400) AS ball_x, ball.y AS ball_y, v[1] AS ball_vx, v[2] AS ball_vy,
    try(one.x - 400) AS platform_1p_x, one.y AS platform_1p_y, try(two.x - 400) AS platform_2p_x,
    two.y AS platform_2p_y, if(hard, try(obstacle.x - 400), 0) AS blocker_x, if(hard, obstacle.y, 0) AS blocker_y,
    text_1p[5:]::INT AS score_1p, text_2p[5:]::INT AS score_2p
FROM picked
