WITH flags AS (
    SELECT match_id, side, f.status = 'GAME_ALIVE' AS live, f.status IS NOT NULL AS logged, reply_kind,
        keymap IS NOT NULL AS has_keys
    FROM side_frames f
    FULL JOIN normalize_commands USING (match_id, seq, side)
    FULL JOIN (SELECT DISTINCT * FROM key_presses) USING (match_id, seq, side)
    WHERE side IN ('1P', '2P')
), players AS (
    SELECT match_id, unnest(['1P', '2P']) AS side FROM (SELECT DISTINCT match_id FROM flags)
)
SELECT match_id, side, count(*) FILTER (live) AS live_frames,
    count(reply_kind) FILTER (live) AS replied, count(*) FILTER (live AND reply_kind IS NULL AND has_keys) AS keyed,
    live_frames - replied - keyed AS unanswered, count(*) FILTER (live AND reply_kind <> 'command') AS invalid_replies,
    count(reply_kind) FILTER (NOT logged) AS orphan_replies, (replied + keyed) / nullif(live_frames, 0) AS coverage
FROM players LEFT JOIN flags USING (match_id, side)
GROUP BY match_id, side
