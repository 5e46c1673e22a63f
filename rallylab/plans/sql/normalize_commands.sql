WITH kinds AS (
    SELECT DISTINCT match_id, seq, side, action AS reply, CASE
        WHEN action IN ('MOVE_LEFT', 'MOVE_RIGHT', 'NONE', 'SERVE_TO_LEFT', 'SERVE_TO_RIGHT') THEN 'command'
        WHEN action = 'RESET' THEN 'reset' WHEN action IS NULL THEN 'missing' ELSE 'invalid' END AS reply_kind
    FROM actions
)
SELECT match_id, seq, side, if(reply_kind = 'command', reply, 'NONE') AS action, reply_kind FROM kinds
