SELECT * FROM ingest_scene_logs
