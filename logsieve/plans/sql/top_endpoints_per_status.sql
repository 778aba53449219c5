WITH parsed AS (
  SELECT CAST(m.code AS INTEGER) AS response_code, m.endpoint AS endpoint
  FROM (SELECT regexp_extract(value, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)', ['ip','ident','usr','stamp','method','endpoint','protocol','code','size']) AS m FROM access_lines) t
  WHERE m.ip <> ''),
counted AS (SELECT response_code, endpoint, count(*) AS n FROM parsed GROUP BY 1, 2)
SELECT response_code, CAST(row_number() OVER (PARTITION BY response_code ORDER BY n DESC, endpoint) AS INTEGER) AS rank,
       endpoint, n
FROM counted QUALIFY rank <= 10
