WITH pieces AS (
  SELECT line_id, CAST(p.pos - 1 AS INTEGER) AS pos, p.entry
  FROM train_lines, LATERAL (SELECT unnest(string_split(value, ',')) AS entry,
                                generate_subscripts(string_split(value, ','), 1) AS pos) p
),
parsed AS (
  SELECT line_id, pos,
         m.ip AS ip_address, m.ident AS client_identd, m.usr AS user_id,
         split_part(m.stamp, ':', 1) AS date,
         substr(m.stamp, strpos(m.stamp, ':') + 1) AS time,
         m.method AS method, m.endpoint AS endpoint, m.protocol AS protocol,
         CAST(m.code AS INTEGER) AS response_code,
         TRY_CAST(m.size AS BIGINT) AS content_size,
         CASE WHEN regexp_matches(m.stamp, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S') END AS event_ts
  FROM (SELECT *, regexp_extract(entry, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)', ['ip','ident','usr','stamp','method','endpoint','protocol','code','size']) AS m FROM pieces) t
  WHERE m.ip <> ''
),
counted AS (SELECT 'endpoint' AS feature, endpoint AS label, count(*) AS n FROM parsed GROUP BY endpoint
            UNION ALL SELECT 'method', method, count(*) FROM parsed GROUP BY method)
SELECT feature, label, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, label) - 1 AS INTEGER) AS idx, n
FROM counted
