WITH layouts AS (
    SELECT DISTINCT *, CASE
        WHEN side = '2P' THEN ['q', 'e', 'a', 'd']
        WHEN keymap = 'local' THEN ['PERIOD', 'SLASH', 'LEFT', 'RIGHT']
        ELSE ['UP', 'DOWN', 'LEFT', 'RIGHT'] END AS layout
    FROM key_presses
)
SELECT match_id, seq, side, CASE
    WHEN list_contains(pressed, layout[1]) THEN 'SERVE_TO_LEFT'
    WHEN list_contains(pressed, layout[2]) THEN 'SERVE_TO_RIGHT'
    WHEN list_contains(pressed, layout[3]) THEN 'MOVE_LEFT'
    WHEN list_contains(pressed, layout[4]) THEN 'MOVE_RIGHT'
    ELSE 'NONE' END AS action
FROM layouts
WHERE side IN ('1P', '2P')
