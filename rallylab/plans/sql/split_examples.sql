SELECT line_id, match_id, seq, side, (('0x' || md5('0:' || match_id)[:8])::BIGINT % 100)::INT AS bucket,
    if(bucket < 80, 'train', 'validation') AS split
FROM load_training_csv
WHERE status = 'GAME_ALIVE'
