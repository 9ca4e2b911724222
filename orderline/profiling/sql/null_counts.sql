SELECT column_name, null_count FROM (${profile_columns}) WHERE null_count > 0
