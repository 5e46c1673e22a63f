WITH turns AS (
    SELECT *, p.ball_x + least(ivx, 0) AS x0, p.ball_x + greatest(ivx, 0) + 10 AS x1,
        p.ball_y + least(ivy, 0) AS y0, p.ball_y + greatest(ivy, 0) + 10 AS y1, CASE
            WHEN platform_1p_x BETWEEN x0 - w AND x1 AND platform_1p_y BETWEEN y0 - h AND y1 THEN '1P'
            WHEN platform_2p_x BETWEEN x0 - w AND x1 AND platform_2p_y BETWEEN y0 - h AND y1 THEN '2P' END AS hit
    FROM flight_steps JOIN match_releases USING (match_id)
    WHERE ivy * ball_vy < 0 OR (ivx * ball_vx < 0 AND wall IS NULL)
), hits AS (
    SELECT match_id, seq, round_no, server AS hitter FROM serve_events
    UNION ALL
    SELECT match_id, seq, round_no, hit FROM turns WHERE (hit = '1P' AND ball_vy < 0) OR (hit = '2P' AND ball_vy > 0)
), balls AS (
    SELECT difficulty, rule_version, if(hitter = '1P', agent_2p, agent_1p) AS agent, abs(ball_vy::BIGINT) AS speed,
        lead(hitter) OVER (PARTITION BY match_id, round_no ORDER BY seq) AS next_hitter,
        next_hitter <> hitter AS returned, next_hitter IS NULL AND outcome = 'GAME_' || hitter || '_WIN' AS missed
    FROM hits JOIN unique_frames USING (match_id, seq) JOIN summarize_rounds USING (match_id, round_no)
    JOIN match_releases USING (match_id)
), strata AS (
    SELECT difficulty, rule_version, count(*) FILTER (missed) AS a, count(*) FILTER (returned) AS b,
        lag(a) OVER w AS c, lag(b) OVER w AS d, a + b + c + d AS n
    FROM balls
    WHERE agent IS NOT NULL AND (returned OR missed)
    GROUP BY difficulty, rule_version, agent, speed
    WINDOW w AS (PARTITION BY difficulty, agent, speed ORDER BY rule_version = 'current')
), pooled AS (
    SELECT difficulty, rule_version, sum(a + b)::BIGINT AS faced, sum(a) / faced AS miss_rate,
        sum(if(n IS NULL, 0, a + b))::BIGINT AS compared, sum(a * d / n) AS r, nullif(sum(b * c / n), 0) AS s,
        exp(1.959963984540054 * sqrt(sum((a + d) * a * d / n / n) / nullif(2 * r * r, 0)
            + sum(((a + d) * b * c + (b + c) * a * d) / n / n) / nullif(2 * r * s, 0)
            + sum((b + c) * b * c / n / n) / (2 * s * s))) AS spread
    FROM strata
    GROUP BY difficulty, rule_version
)
SELECT difficulty, rule_version, faced, miss_rate, compared, r / s AS odds_ratio, r / s / spread AS odds_low,
    r / s * spread AS odds_high,
    CASE WHEN odds_low > 1 THEN 'HARDER' WHEN odds_high < 1 THEN 'EASIER' WHEN spread > 0 THEN 'UNCLEAR' END AS verdict
FROM pooled
