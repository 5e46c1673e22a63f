SELECT * FROM valid_scene_lines
QUALIFY line_id = max(line_id) OVER (PARTITION BY match_id, seq)
