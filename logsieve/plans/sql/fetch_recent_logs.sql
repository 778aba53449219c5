WITH busiest AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 10000000) AS BIGINT) * 10000000) AS s, count(*) AS n
  FROM shipped_docs WHERE log_type = 'access_log' GROUP BY 1 ORDER BY n DESC, s LIMIT 1
),
now AS (SELECT s + INTERVAL 10 SECOND AS now FROM busiest),
docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
cands AS (SELECT docs.* FROM docs, now WHERE ingested_ts >= now.now - INTERVAL 10 SECOND AND ingested_ts < now.now),
kept AS (SELECT * FROM cands ORDER BY ingested_ts, doc_id LIMIT 500)
SELECT (SELECT now FROM now) AS now, (SELECT count(*) FROM kept) AS n_hits, (SELECT count(message) FROM kept) AS n_messages,
       coalesce((SELECT string_agg(message, ',' ORDER BY ingested_ts, doc_id) FROM kept), '') AS payload,
       (SELECT count(*) FROM cands) > 500 AS capped
