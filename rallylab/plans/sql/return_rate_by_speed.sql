SELECT agent, speed, count(*) AS faced, count(*) FILTER (shot_result = 'RETURNED') AS returned,
    count(*) FILTER (shot_result = 'WON') AS missed, returned / faced AS return_rate,
    avg(abs(ball_x::BIGINT - platform_x - 15)) FILTER (shot_result = 'WON') AS mean_miss_distance
FROM rally_shots s
JOIN side_agents a ON a.match_id = s.match_id AND a.side <> s.hitter
JOIN side_frames f ON f.match_id = s.match_id AND f.seq = s.end_seq AND f.side = a.side
WHERE shot_result IN ('RETURNED', 'WON')
GROUP BY agent, speed
