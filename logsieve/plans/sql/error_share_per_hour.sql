WITH parsed AS (
  SELECT line_id,
         m.ip AS ip_address, m.ident AS client_identd, m.usr AS user_id,
         split_part(m.stamp, ':', 1) AS date,
         substr(m.stamp, strpos(m.stamp, ':') + 1) AS time,
         m.method AS method, m.endpoint AS endpoint, m.protocol AS protocol,
         CAST(m.code AS INTEGER) AS response_code,
         TRY_CAST(m.size AS BIGINT) AS content_size,
         CASE WHEN regexp_matches(m.stamp, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S') END AS event_ts
  FROM (SELECT *, regexp_extract(value, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)', ['ip','ident','usr','stamp','method','endpoint','protocol','code','size']) AS m FROM access_lines) t
  WHERE m.ip <> ''
),
one AS (SELECT DISTINCT line_id, date_trunc('hour', event_ts) AS hour, response_code FROM parsed WHERE event_ts IS NOT NULL)
SELECT hour, count(*) AS n, count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS n_5xx,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) / count(*) AS share
FROM one GROUP BY hour
