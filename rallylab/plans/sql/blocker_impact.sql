SELECT agent, count(*) AS shots, count(*) FILTER (blocker_hits > 0) AS blocked, blocked / shots AS blocked_share,
    count(*) FILTER (blocker_hits > 0 AND shot_result = 'WON') AS blocked_won,
    count(*) FILTER (blocker_hits > 0 AND shot_result = 'LOST') AS blocked_lost,
    count(*) FILTER (blocker_hits > 0 AND shot_result = 'REBOUND') AS blocked_saved,
    count(*) FILTER (blocker_hits = 0 AND shot_result = 'WON') AS clear_won,
    blocked_won / nullif(blocked, 0) AS blocked_win_share, clear_won / nullif(shots - blocked, 0) AS clear_win_share
FROM rally_shots s JOIN side_agents a ON a.match_id = s.match_id AND a.side = s.hitter
WHERE difficulty = 'HARD' AND shot_result <> 'OPEN'
GROUP BY agent
