WITH pieces AS (
  SELECT payload_id, CAST(p.pos - 1 AS INTEGER) AS pos, p.entry
  FROM packed_payloads, LATERAL (SELECT unnest(string_split(value, ',')) AS entry,
                                generate_subscripts(string_split(value, ','), 1) AS pos) p
)
SELECT payload_id, pos, entry FROM pieces
