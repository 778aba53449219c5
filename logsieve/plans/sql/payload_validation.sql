WITH pieces AS (
  SELECT payload_id, CAST(p.pos - 1 AS INTEGER) AS pos, p.entry
  FROM packed_payloads, LATERAL (SELECT unnest(string_split(value, ',')) AS entry,
                                generate_subscripts(string_split(value, ','), 1) AS pos) p
)
SELECT payload_id, CAST(count(*) AS INTEGER) AS n_pieces,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(entry, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)'), false)) AS INTEGER) AS n_rejected,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(entry, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)'), false)) = 0 AS valid
FROM pieces GROUP BY payload_id
