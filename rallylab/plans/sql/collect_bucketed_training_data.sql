SELECT * FROM collect_training_data
