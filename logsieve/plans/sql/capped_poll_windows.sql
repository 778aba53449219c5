WITH docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
windowed AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 10000000) AS BIGINT) * 10000000) AS window_start, * FROM docs),
capped AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY ingested_ts, doc_id) AS INTEGER) AS rank
  FROM windowed QUALIFY rank <= 500)
SELECT window_start, rank, doc_id, message FROM capped
