WITH docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
windowed AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 10000000) AS BIGINT) * 10000000) AS window_start, * FROM docs)
SELECT window_start, least(count(*), 500) AS n_returned, count(*) AS n_matched, count(*) - least(count(*), 500) AS n_dropped
FROM windowed GROUP BY window_start
