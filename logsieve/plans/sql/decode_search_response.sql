WITH r AS (
  SELECT response_id, polled_ts,
         CASE WHEN body IS NULL THEN 'failed' WHEN NOT json_valid(body) THEN 'invalid' ELSE 'ok' END AS status,
         body
  FROM search_responses)
SELECT response_id, polled_ts, status,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(body, '$.hits.hits') AS INTEGER) END AS n_hits,
       CASE WHEN status = 'ok' THEN CAST(json_extract(body, '$.hits.total.value') AS BIGINT) END AS total,
       coalesce(status = 'ok' AND CAST(json_extract(body, '$.hits.total.value') AS BIGINT)
                > json_array_length(body, '$.hits.hits'), false) AS capped
FROM r
