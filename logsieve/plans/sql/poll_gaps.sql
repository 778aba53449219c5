WITH polls AS (
  SELECT DISTINCT polled_ts FROM search_responses WHERE body IS NOT NULL AND json_valid(body)),
gaps AS (
  SELECT lag(polled_ts) OVER (ORDER BY polled_ts) AS gap_start, polled_ts - INTERVAL 10 SECOND AS gap_end FROM polls),
docs AS (
  SELECT DISTINCT doc_id, ingested_ts FROM shipped_docs WHERE log_type = 'access_log')
SELECT gap_start, gap_end, count(doc_id) AS n_documents
FROM gaps LEFT JOIN docs ON gap_start <= ingested_ts AND ingested_ts < gap_end
WHERE gap_start < gap_end
GROUP BY gap_start, gap_end
