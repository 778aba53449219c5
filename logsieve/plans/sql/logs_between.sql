WITH busiest AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingested_ts) / 10000000) AS BIGINT) * 10000000) AS s, count(*) AS n
  FROM shipped_docs WHERE log_type = 'access_log' GROUP BY 1 ORDER BY n DESC, s LIMIT 1
),
now AS (SELECT s + INTERVAL 10 SECOND AS now FROM busiest),
docs AS (SELECT DISTINCT * FROM shipped_docs WHERE log_type = 'access_log'),
day AS (SELECT date_trunc('day', now) AS gte, date_trunc('day', now) + INTERVAL 1 DAY AS lt FROM now)
SELECT doc_id, message, event_ts AS date, ingested_ts FROM docs, day WHERE ingested_ts >= gte AND ingested_ts < lt
