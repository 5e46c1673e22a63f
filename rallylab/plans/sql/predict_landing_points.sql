SELECT match_id, seq, side, target_y, pred_landing_x FROM side_frames
