SELECT * EXCLUDE (landed_at, after_error) FROM ${good_records}
