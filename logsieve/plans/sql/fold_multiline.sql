WITH one AS (SELECT DISTINCT file_path, line_no, value, ingested_ts FROM app_log_lines),
starts AS (
  SELECT *, CASE WHEN regexp_matches(value, '^[\t\n\x0B\f\r ]')
                  AND line_no <> min(line_no) OVER (PARTITION BY file_path) THEN 0 ELSE 1 END AS is_start
  FROM one),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY file_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS entry
  FROM starts),
folded AS (
  SELECT file_path, min(line_no) AS line_no, CAST(count(*) AS INTEGER) AS n_lines,
         string_agg(value, chr(10) ORDER BY line_no) AS message, arg_min(ingested_ts, line_no) AS ingested_ts
  FROM numbered GROUP BY file_path, entry)
SELECT file_path, line_no, n_lines, message, ingested_ts FROM folded
