-- What the first of two runs sees.
FROM ${dated_readings} WHERE loaded_at < TIMESTAMPTZ '2025-01-05 13:00:00+00'
