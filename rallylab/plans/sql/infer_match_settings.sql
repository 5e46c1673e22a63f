WITH returns AS (
    SELECT match_id, ivx, ball_vx,
        sign(if(hit_object = '1P', platform_1p_x::BIGINT - p.platform_1p_x, platform_2p_x::BIGINT - p.platform_2p_x))
            * sign(ivx) AS pull,
        if(ivx > 0, 1, -1) * CASE WHEN pull > 0 THEN abs(ivy) + 3 WHEN pull < 0 THEN -abs(ivy) ELSE abs(ivy) END AS cut
    FROM contact_events JOIN flight_steps USING (match_id, seq)
    WHERE is_return AND NOT at_wall
), votes AS (
    SELECT match_id, count(*) FILTER (ball_vx = cut) AS sliced, count(*) FILTER (ball_vx = ivx) AS plain
    FROM returns
    WHERE cut <> ivx
    GROUP BY match_id
), serves AS (
    SELECT match_id, abs(ball_vy::BIGINT) AS speed
    FROM frame_steps
    WHERE ball_served AND NOT p.ball_served AND serving_side IN ('1P', '2P') AND speed BETWEEN 1 AND 30
    GROUP BY match_id, speed
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, speed) = 1
), sizes AS (
    SELECT match_id, count(*) AS frame_count, count(*) FILTER (blocker_y = 240) AS blocker_frames
    FROM unique_frames
    GROUP BY match_id
)
SELECT match_id,
    CASE WHEN 2 * blocker_frames > frame_count THEN 'HARD' WHEN plain > sliced THEN 'EASY' WHEN sliced > 0 THEN 'NORMAL'
        END AS difficulty,
    speed::INT AS init_vel, frame_count, blocker_frames, coalesce(sliced, 0) AS sliced_returns,
    coalesce(plain, 0) AS plain_returns
FROM sizes LEFT JOIN votes USING (match_id) LEFT JOIN serves USING (match_id)
