SELECT line_id, value FROM access_lines
WHERE NOT coalesce(regexp_matches(value, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)'), false)
