SELECT * FROM label_with_column_policy
