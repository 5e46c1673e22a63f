WITH records AS (
    SELECT k.*, ball_served, ('0x' || md5(concat_ws(',', frame, status, ball_x, ball_y, ball_vx, ball_vy, ball_served,
        serving_side, platform_1p_x, platform_1p_y, platform_2p_x, platform_2p_y, coalesce(blocker_x, 0),
        coalesce(blocker_y, 0)))[:16])::UBIGINT::BIT::BIGINT AS digest
    FROM rebuild_unkeyed_matches k JOIN load_training_csv USING (line_id)
), hashes AS (
    SELECT *, xor(digest, (slot - 8) * (1::BIGINT << 60)) AS h FROM (SELECT *, unnest(range(16)) AS slot FROM records)
), lowest AS (
    SELECT side, match_no, slot, coalesce(min(h) FILTER (ball_served), min(h)) AS h FROM hashes GROUP BY ALL
), marks AS (
    SELECT side, match_no, row_number() OVER (PARTITION BY side, slot, h ORDER BY match_no) AS nth,
        ('0x' || md5(concat_ws(',', slot, h, nth))[:16])::UBIGINT::BIT::BIGINT AS mark
    FROM lowest
), named AS (
    SELECT *, bit_xor(mark) OVER (PARTITION BY side, match_no) AS own_id FROM marks
), links AS (
    SELECT b.side, b.match_no, a.own_id AS linked_id
    FROM named a JOIN named b ON a.mark = b.mark AND a.side < b.side
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT side, match_no, coalesce(linked_id, own_id) AS match_id, count(*) AS records, max(score_1p) AS score_1p,
    max(score_2p) AS score_2p, bool_or(match_end) AS finished, if(linked_id IS NULL, 'added', 'joined') AS import_state
FROM records
JOIN (SELECT DISTINCT side, match_no, own_id FROM named) USING (side, match_no)
LEFT JOIN links USING (side, match_no)
GROUP BY side, match_no, linked_id, own_id
