WITH docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
windowed AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 10000000) AS BIGINT) * 10000000) AS window_start, * FROM docs)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, doc_id, ingested_ts, message FROM windowed
