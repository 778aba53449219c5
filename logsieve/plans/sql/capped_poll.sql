WITH busiest AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 10000000) AS BIGINT) * 10000000) AS s, count(*) AS n
  FROM shipped_docs WHERE log_type = 'access_log' GROUP BY 1 ORDER BY n DESC, s LIMIT 1
),
now AS (SELECT s + INTERVAL 10 SECOND AS now FROM busiest),
docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
cands AS (SELECT docs.* FROM docs, now WHERE ingested_ts >= now.now - INTERVAL 10 SECOND AND ingested_ts < now.now)
SELECT CAST(row_number() OVER (ORDER BY ingested_ts, doc_id) AS INTEGER) AS rank, doc_id, message, ingested_ts
FROM cands QUALIFY rank <= 500
