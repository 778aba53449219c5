WITH accepted AS (
  SELECT *, CAST(m.code AS INTEGER) AS response_code,
         CASE WHEN regexp_matches(m.stamp, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S') END AS event_ts
  FROM (SELECT *, regexp_extract(value, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)', ['ip','ident','usr','stamp','method','endpoint','protocol','code','size']) AS m FROM access_lines) t
  WHERE m.ip <> ''
)
SELECT make_timestamp(CAST(floor(epoch_us(event_ts) / 10000000) AS BIGINT) * 10000000) AS window_start, response_code, count(*) AS n
FROM accepted WHERE event_ts IS NOT NULL GROUP BY 1, 2
