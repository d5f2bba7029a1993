"""Station and air quality reports computed from the bronze layer."""
