"""End-to-end jobs. Each takes a session and the folder holding the log tables
(``<table>.parquet``) and returns the result as a DataFrame. Jobs that persist
intermediate output write it below ``spark.checkpoint.dir``."""
