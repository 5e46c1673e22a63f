WITH RECURSIVE records AS (
    SELECT line_id, side, (status IN ('GAME_1P_WIN', 'GAME_DRAW'))::INT AS one,
        (status IN ('GAME_2P_WIN', 'GAME_DRAW'))::INT AS two,
        lag(line_id) OVER w IS NULL OR (frame = 0 AND serving_side = '1P'
            AND NOT lag(one + two > 0 AND serving_side = '2P') OVER w) AS restarts,
        lag(status) OVER w <> 'GAME_ALIVE' OR frame <= lag(frame) OVER w AS new_round,
        lead(line_id) OVER w AS next_line
    FROM load_training_csv
    WINDOW w AS (PARTITION BY side ORDER BY line_id)
), events AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY line_id) AS n FROM records WHERE restarts OR one + two > 0
), walk AS (
    SELECT side, n, next_line, one AS a, two AS b FROM events WHERE n = 1
    UNION ALL
    SELECT e.side, e.n, e.next_line, if(restarts OR 3 IN (a, b), 0, a) + one, if(restarts OR 3 IN (a, b), 0, b) + two
    FROM walk JOIN events e ON e.side = walk.side AND e.n = walk.n + 1
), numbered AS (
    SELECT *, restarts OR after_end IS NOT NULL AS starts,
        count(*) FILTER (starts) OVER (PARTITION BY side ORDER BY line_id) AS match_no
    FROM records LEFT JOIN (SELECT next_line AS after_end FROM walk WHERE 3 IN (a, b)) ON line_id = after_end
)
SELECT line_id, side, match_no, (count(*) FILTER (starts OR new_round) OVER w)::INT AS round_no,
    row_number() OVER w - 1 AS seq, (sum(one) OVER w)::INT AS score_1p, (sum(two) OVER w)::INT AS score_2p,
    3 IN (score_1p, score_2p) AS match_end
FROM numbered
WINDOW w AS (PARTITION BY side, match_no ORDER BY line_id)
