"""End-to-end jobs. Each public function takes ``(spark, data_dir)``, reads the
payment tables stored as ``<data_dir>/<table>.parquet`` and returns a DataFrame."""
