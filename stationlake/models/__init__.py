"""Station and air quality models, trained on the full dataset with Spark MLlib and aggregations."""
