WITH arrivals AS (
    SELECT match_id, seq, status <> 'GAME_ALIVE' AS ends_round, epoch_us(ts) AS micros,
        floor(epoch(received_at) / 30) AS batch
    FROM valid_scene_lines JOIN scene_lines USING (line_id)
    WHERE ts IS NOT NULL
), compared AS (
    SELECT *, greatest(
        max(micros) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - micros, 0) AS behind
    FROM arrivals
), judged AS (
    SELECT *, unnest([0, 60, 600, 3600, 86400, 604800])::BIGINT AS delay_seconds
    FROM compared
    QUALIFY row_number() OVER (PARTITION BY match_id, seq ORDER BY batch, behind, ends_round) = 1
), losses AS (
    SELECT delay_seconds, count(*) FILTER (late) AS late_frames, late_frames / count(*) AS late_share,
        count(*) FILTER (late AND ends_round) AS late_round_ends,
        count(DISTINCT match_id) FILTER (late AND ends_round) AS matches_at_risk,
        matches_at_risk / count(DISTINCT match_id) AS share_at_risk
    FROM (SELECT *, behind > delay_seconds * 1000000 AS late FROM judged)
    GROUP BY delay_seconds
)
SELECT *, delay_seconds IS NOT DISTINCT FROM min(delay_seconds) FILTER (share_at_risk <= 0.01) OVER () AS recommended
FROM losses
