WITH r AS (
  SELECT response_id, json_extract(body, '$.hits.hits[*]') AS hits
  FROM search_responses WHERE body IS NOT NULL AND json_valid(body)),
h AS (SELECT response_id, generate_subscripts(hits, 1) AS i, unnest(hits) AS hit FROM r)
SELECT response_id, CAST(i - 1 AS INTEGER) AS pos,
       hit -> '_source' ->> 'message' AS message,
       hit -> '_source' ->> '@timestamp' AS date,
       TRY_CAST(hit -> '_source' -> 'event' ->> 'ingested' AS TIMESTAMPTZ) AS ingested_ts
FROM h
