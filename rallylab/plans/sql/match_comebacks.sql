WITH decided AS (
    SELECT match_id, if(score_1p > score_2p, '1P', '2P') AS winner
    FROM running_scores
    WHERE match_end AND score_1p <> score_2p
), history AS (
    SELECT *, if(winner = '1P', score_2p, score_1p) AS theirs, if(winner = '1P', score_1p, score_2p) AS ours,
        nullif(sign(score_1p - score_2p), 0) AS leader
    FROM running_scores JOIN decided USING (match_id) JOIN logged_matches USING (match_id)
), linked AS (
    SELECT *, lag(theirs, 1, 0) OVER w AS theirs_before, lag(leader IGNORE NULLS) OVER w AS last_leader
    FROM history
    WINDOW w AS (PARTITION BY match_id ORDER BY round_no)
)
SELECT match_id, winner, max(score_1p) AS score_1p, max(score_2p) AS score_2p, count(*) AS rounds,
    greatest(max(theirs - ours), 0) AS max_deficit, max_deficit > 0 AS comeback,
    count(*) FILTER (leader <> last_leader) AS lead_changes,
    count(*) FILTER (theirs_before = game_over_score - 1) AS match_points_survived
FROM linked
GROUP BY match_id, winner
