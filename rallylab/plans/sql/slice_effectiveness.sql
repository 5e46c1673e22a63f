WITH kinds AS (
    SELECT difficulty, slice_kind, count(*) AS shots, count(*) FILTER (shot_result = 'WON') AS won,
        count(*) FILTER (shot_result = 'LOST') AS lost, count(*) FILTER (shot_result = 'RETURNED') AS returned,
        won / shots AS win_share, avg(speed) AS mean_speed
    FROM classify_slices JOIN rally_shots USING (match_id, seq) JOIN logged_matches USING (match_id)
    WHERE shot_result <> 'OPEN'
    GROUP BY difficulty, slice_kind
)
SELECT k.*, k.win_share / nullif(flat.win_share, 0) AS lift
FROM kinds k LEFT JOIN kinds flat ON flat.difficulty = k.difficulty AND flat.slice_kind = 'FLAT'
