SELECT line_id, value AS message, 'plain' AS codec, 'access_log' AS log_type FROM access_lines
