SELECT DISTINCT file_path, line_no, value AS message, ingested_ts, 'access' AS kind FROM access_lines
UNION ALL
SELECT DISTINCT file_path, line_no, value, ingested_ts, 'application' FROM app_log_lines
