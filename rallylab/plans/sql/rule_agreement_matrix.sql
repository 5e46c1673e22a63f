WITH pairs AS (
    SELECT side, l.action AS logged_action, r.action AS rule_action, count(*) AS n
    FROM collect_training_data l JOIN collect_rule_training_data r USING (match_id, seq, side)
    GROUP BY ALL
), names AS (
    SELECT DISTINCT side, ['MOVE_LEFT', 'MOVE_RIGHT', 'NONE', 'SERVE_TO_LEFT', 'SERVE_TO_RIGHT'] AS commands FROM pairs
), grid AS (
    SELECT side, logged_action, unnest(commands) AS rule_action
    FROM (SELECT *, unnest(commands) AS logged_action FROM names)
), cells AS (
    SELECT g.*, coalesce(n, 0) AS examples FROM grid g LEFT JOIN pairs USING (side, logged_action, rule_action)
)
SELECT *, examples / nullif(sum(examples) OVER (PARTITION BY side, logged_action), 0) AS row_share,
    sum(examples) FILTER (logged_action = rule_action) OVER w / sum(examples) OVER w AS accuracy
FROM cells
WINDOW w AS (PARTITION BY side)
