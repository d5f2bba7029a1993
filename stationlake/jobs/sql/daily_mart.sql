WITH source AS ${dated_readings} SELECT * FROM ${daily_rows}
