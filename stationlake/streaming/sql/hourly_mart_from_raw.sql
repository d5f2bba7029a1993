WITH bronze_readings AS ${good_records} SELECT * FROM ${hourly_mart}
