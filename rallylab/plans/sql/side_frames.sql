-- Every frame once per side, with that side's paddle and landing point.
WITH sides AS (
    SELECT *, if(side = '1P', platform_1p_x, platform_2p_x) AS platform_x, if(side = '1P', 420, 70) AS target_y,
        ball_y::HUGEINT AS y, abs(ball_vy::HUGEINT) AS speed
    FROM (SELECT *, unnest(['1P', '2P']) AS side FROM unique_frames)
), unfolded AS (
    SELECT *, ball_x * speed + ball_vx * CASE
        WHEN (target_y - y) * ball_vy >= 0 THEN abs(target_y - y)
        WHEN ball_vy > 0 THEN 1000 - y - target_y
        ELSE y + target_y END AS reach, 400 * speed AS period
    FROM sides
)
SELECT * EXCLUDE (y, speed, reach, period), CASE
    WHEN ball_vy = 0 THEN ball_x::DOUBLE
    ELSE (200 * speed - abs((reach % period + period) % period - 200 * speed))::DOUBLE / speed END AS pred_landing_x
FROM unfolded
