WITH filled AS (
    SELECT match_id, coalesce(m.difficulty, 'NORMAL') AS difficulty, coalesce(m.game_over_score, 3) AS game_over_score,
        coalesce(m.init_vel, 7) AS init_vel,
        (m.difficulty IS NULL)::INT + (m.game_over_score IS NULL)::INT + (m.init_vel IS NULL)::INT AS defaults_used
    FROM match_settings m
)
SELECT *, concat_ws(',',
        CASE WHEN difficulty NOT IN ('EASY', 'NORMAL', 'HARD') THEN 'difficulty' END,
        CASE WHEN game_over_score NOT BETWEEN 1 AND 15 THEN 'game_over_score' END,
        CASE WHEN init_vel NOT BETWEEN 1 AND 30 THEN 'init_vel' END) AS errors,
    errors = '' AS valid, difficulty = 'EASY' AS easy_warning
FROM filled
