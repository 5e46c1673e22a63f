WITH turns AS (
    SELECT *, p.ball_x + least(ivx, 0) AS x0, p.ball_x + greatest(ivx, 0) + 10 AS x1,
        p.ball_y + least(ivy, 0) AS y0, p.ball_y + greatest(ivy, 0) + 10 AS y1, CASE
            WHEN platform_1p_x BETWEEN x0 - w AND x1 AND platform_1p_y BETWEEN y0 - h AND y1 THEN '1P'
            WHEN platform_2p_x BETWEEN x0 - w AND x1 AND platform_2p_y BETWEEN y0 - h AND y1 THEN '2P' END AS hit,
        sign(if(hit = '1P', platform_1p_x::BIGINT - p.platform_1p_x, platform_2p_x::BIGINT - p.platform_2p_x))
            * sign(ivx) AS pull
    FROM flight_steps JOIN match_releases USING (match_id)
    WHERE difficulty <> 'EASY' AND (ivy * ball_vy < 0 OR (ivx * ball_vx < 0 AND wall IS NULL))
), checks AS (
    SELECT match_id, seq, 'status' AS rule_name, status = expected_status AS ok
    FROM unique_frames JOIN label_by_rule_version USING (match_id, seq)
    WHERE side = '1P'
    UNION ALL
    SELECT match_id, seq, 'serve', side_ok AND speed_ok AND ball_y = if(server = '1P', 410, 70 + h)
        AND ball_x = if(server = '1P', platform_1p_x, platform_2p_x)::BIGINT + w // 2 - 5
    FROM serve_events JOIN unique_frames USING (match_id, seq) JOIN match_releases USING (match_id)
    UNION ALL
    SELECT f.match_id, f.seq, 'paddle',
        if(side = '1P', platform_1p_x::BIGINT - p.platform_1p_x, platform_2p_x::BIGINT - p.platform_2p_x) = CASE
            WHEN action = 'MOVE_LEFT' AND if(side = '1P', p.platform_1p_x, p.platform_2p_x) > 0 THEN -5
            WHEN action = 'MOVE_RIGHT' AND if(side = '1P', p.platform_1p_x, p.platform_2p_x) < 200 - w THEN 5
            ELSE 0 END
    FROM frame_steps f JOIN match_releases USING (match_id)
    JOIN normalize_commands r ON r.match_id = f.match_id AND r.seq = f.seq - 1 AND side IN ('1P', '2P')
    UNION ALL SELECT match_id, seq, 'blocker', ok FROM blocker_motion
    UNION ALL SELECT match_id, seq, 'speedup', ok FROM speedup_events
    UNION ALL
    SELECT match_id, seq, 'slice', ball_vx = if(wall IS NOT NULL, -ivx,
        if(ivx > 0, 1, -1) * CASE WHEN pull > 0 THEN abs(ivy) + 3 WHEN pull < 0 THEN -abs(ivy) ELSE abs(ivy) END)
    FROM turns
    WHERE (hit = '1P' AND ball_vy < 0) OR (hit = '2P' AND ball_vy > 0)
    UNION ALL
    SELECT match_id, NULL, unnest(['serve', 'paddle', 'blocker', 'speedup', 'slice']), NULL FROM logged_matches
)
SELECT match_id, rule_name, rule_version, count(ok) AS checked, count(*) FILTER (NOT ok) AS violations,
    min(seq) FILTER (NOT ok) AS first_violation_seq
FROM checks JOIN match_releases USING (match_id)
GROUP BY match_id, rule_name, rule_version
