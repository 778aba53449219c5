WITH docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
slid AS (SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 2000000) AS BIGINT) * 2000000) - to_seconds(2 * k) AS window_start, doc_id
          FROM docs, range(5) r(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, doc_id FROM slid
