"""Jobs over a data folder: each takes ``(spark, data_dir)`` plus optional parameters."""
