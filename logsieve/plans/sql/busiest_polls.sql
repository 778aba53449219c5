WITH docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
windowed AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 10000000) AS BIGINT) * 10000000) AS window_start, * FROM docs),
counted AS (
  SELECT window_start, count(*) AS n_matched, least(count(*), 500) AS n_returned,
         count(*) - least(count(*), 500) AS n_dropped
  FROM windowed GROUP BY window_start)
SELECT CAST(row_number() OVER (ORDER BY n_matched DESC, window_start) AS INTEGER) AS rank,
       window_start, n_matched, n_returned, n_dropped
FROM counted ORDER BY n_matched DESC, window_start LIMIT 10
