WITH train_pieces AS (
  SELECT line_id, CAST(p.pos - 1 AS INTEGER) AS pos, p.entry
  FROM train_lines, LATERAL (SELECT unnest(string_split(value, ',')) AS entry,
                                    generate_subscripts(string_split(value, ','), 1) AS pos) p),
train AS (
  SELECT line_id, pos, m.ip AS ip_address, m.method AS method, m.endpoint AS endpoint,
         CAST(m.code AS INTEGER) AS response_code,
         CASE WHEN regexp_matches(m.stamp, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S') END AS event_ts
  FROM (SELECT *, regexp_extract(entry, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)', ['ip','ident','usr','stamp','method','endpoint','protocol','code','size']) AS m FROM train_pieces) t
  WHERE m.ip <> ''),
vocab AS (
  SELECT feature, label, row_number() OVER (PARTITION BY feature ORDER BY n DESC, label) - 1 AS idx
  FROM (SELECT 'endpoint' AS feature, endpoint AS label, count(*) AS n FROM train GROUP BY endpoint
        UNION ALL SELECT 'method', method, count(*) FROM train GROUP BY method) c),
n_endpoints AS (SELECT count(*) AS ne FROM vocab WHERE feature = 'endpoint'),
slots AS (
  SELECT 0 AS slot, 'code' AS feature, NULL AS label
  UNION ALL
  SELECT CAST(CASE feature WHEN 'endpoint' THEN 1 + idx ELSE 1 + ne + idx END AS INTEGER), feature, label
  FROM vocab, n_endpoints),
labelled AS (SELECT *, CAST(response_code > 250 AS INTEGER) AS cluster FROM train),
centers AS (
  SELECT l.cluster, s.slot,
         avg(CASE WHEN s.slot = 0 THEN CAST(l.response_code AS DOUBLE)
                  WHEN s.feature = 'endpoint' THEN CAST(l.endpoint = s.label AS DOUBLE)
                  ELSE CAST(l.method = s.label AS DOUBLE) END) AS value
  FROM labelled l, slots s GROUP BY l.cluster, s.slot),
per_cluster AS (
  SELECT cluster, max(CASE WHEN slot = 0 THEN value END) AS c0,
         sum(CASE WHEN slot > 0 THEN value * value ELSE 0 END) AS rest
  FROM centers GROUP BY cluster),
access AS (
  SELECT line_id, ingested_ts, m.ip AS ip_address, m.method AS method, m.endpoint AS endpoint,
         CAST(m.code AS INTEGER) AS response_code,
         CASE WHEN regexp_matches(m.stamp, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S') END AS event_ts
  FROM (SELECT *, regexp_extract(value, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)', ['ip','ident','usr','stamp','method','endpoint','protocol','code','size']) AS m FROM access_lines) t
  WHERE m.ip <> ''),
access_one AS (SELECT DISTINCT line_id, ip_address, method, endpoint, response_code, event_ts, ingested_ts FROM access),
rows_slots AS (
  SELECT r.*, e.slot AS e_slot, m.slot AS m_slot
  FROM access_one r
  LEFT JOIN slots e ON e.feature = 'endpoint' AND e.label = r.endpoint
  LEFT JOIN slots m ON m.feature = 'method' AND m.label = r.method),
dists AS (
  SELECT rs.*, k.cluster,
         (rs.response_code - k.c0) * (rs.response_code - k.c0) + k.rest
           + coalesce(1 - 2 * ce.value, 0) + coalesce(1 - 2 * cm.value, 0) AS sq_distance
  FROM rows_slots rs CROSS JOIN per_cluster k
  LEFT JOIN centers ce ON ce.cluster = k.cluster AND ce.slot = rs.e_slot
  LEFT JOIN centers cm ON cm.cluster = k.cluster AND cm.slot = rs.m_slot),
scored AS (
  SELECT * EXCLUDE (rk), CAST(round_even(sqrt(sq_distance), 0) AS BIGINT) AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY sq_distance, cluster) AS rk FROM dists) d
  WHERE rk = 1),
flagged AS (SELECT a.* FROM access a JOIN scored s USING (line_id) WHERE s.score > 100)
SELECT f.line_id, printf('%s - detector - WARNING - (%d, %d, ''%s'', ''%s'')',
                         strftime(f.ingested_ts, '%Y-%m-%d %H:%M:%S,%g'), s.score, f.response_code, f.endpoint, f.method) AS line
FROM flagged f JOIN scored s USING (line_id)
