WITH source AS ${dated_readings} SELECT * EXCLUDE (loaded_at) FROM ${detail_rows}
