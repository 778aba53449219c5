WITH alerts AS (
  SELECT DISTINCT file_path, line_no,
         try_strptime(m.t, '%Y-%m-%d %H:%M:%S,%g') AS log_ts, m.logger AS logger,
         TRY_CAST(m.score AS BIGINT) AS score, TRY_CAST(m.code AS INTEGER) AS response_code,
         m.endpoint AS endpoint, m.method AS method
  FROM (SELECT *, regexp_extract(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) - ([^ ]+) - WARNING - \((-?[0-9]+), (-?[0-9]+), ''(.*)'', ''(.*)''\)\r?\z', ['t','logger','score','code','endpoint','method']) AS m
        FROM app_log_lines WHERE regexp_matches(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) - ([^ ]+) - WARNING - \((-?[0-9]+), (-?[0-9]+), ''(.*)'', ''(.*)''\)\r?\z')) a)
SELECT date_trunc('hour', log_ts) AS hour, response_code, count(*) AS n, max(score) AS max_score
FROM alerts GROUP BY 1, 2
