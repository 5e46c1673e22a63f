WITH finals AS (
    SELECT s.*, final_vx, final_vy, unnest(['1P', '2P']) AS side,
        CASE WHEN score_1p > score_2p THEN '1P' WHEN score_1p < score_2p THEN '2P' ELSE 'No one' END AS winner
    FROM running_scores s JOIN summarize_rounds USING (match_id, round_no)
    WHERE match_end
)
SELECT match_id, side, if(side = '1P', score_1p, score_2p) AS score,
    if(winner IN (side, 'No one'), 1, 2) AS player_rank,
    CASE winner WHEN side THEN 'GAME_PASS' WHEN 'No one' THEN 'GAME_DRAW' ELSE 'GAME_OVER' END AS player_status,
    winner, round_length AS frame_used, final_vx AS ball_vx, final_vy AS ball_vy,
    winner || ' wins! Final score: ' || score_1p || '-' || score_2p AS summary
FROM finals
