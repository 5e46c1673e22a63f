WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY agent ORDER BY ended_at, match_id) AS nth
    FROM agent_results
    WHERE agent <> opponent
), streaks AS (
    SELECT *, nth - coalesce(max(nth) FILTER (NOT won) OVER (PARTITION BY agent ORDER BY nth), 0) AS streak
    FROM numbered
), days AS (
    SELECT agent, play_date, count(*) AS played, count(*) FILTER (won) AS wins, arg_max(streak, nth) AS win_streak
    FROM streaks
    GROUP BY agent, play_date
)
SELECT agent, play_date, played, wins, (sum(played) OVER w)::BIGINT AS played_7d, (sum(wins) OVER w)::BIGINT AS wins_7d,
    wins_7d / played_7d AS win_rate_7d, win_streak
FROM days
WINDOW w AS (PARTITION BY agent ORDER BY play_date RANGE INTERVAL 6 DAYS PRECEDING)
