SELECT line_id,
       CASE WHEN value IS NULL OR value = '' THEN 'empty'
            WHEN NOT regexp_matches(value, '^[^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ \[') THEN 'client'
            WHEN NOT regexp_matches(value, '^[^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ \[[0-9A-Za-z_:/]+[\t\n\x0B\f\r ]\] ') THEN 'stamp'
            WHEN NOT regexp_matches(value, '^[^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ \[[0-9A-Za-z_/]*:[0-9A-Za-z_:/]*[\t\n\x0B\f\r ]\] ') THEN 'stamp_colon'
            WHEN NOT regexp_matches(value, '^[^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ \[[0-9A-Za-z_/]*:[0-9A-Za-z_:/]*[\t\n\x0B\f\r ]\] "[^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+" ') THEN 'request'
            WHEN NOT regexp_matches(value, '^[^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ \[[0-9A-Za-z_/]*:[0-9A-Za-z_:/]*[\t\n\x0B\f\r ]\] "[^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+ [^\t\n\x0B\f\r ]+" [0-9]{3} ') THEN 'status'
            ELSE 'size' END AS reason
FROM access_lines
WHERE NOT coalesce(regexp_matches(value, '^([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) \[([0-9A-Za-z_/]*:[0-9A-Za-z_:/]*)[\t\n\x0B\f\r ]\] "([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+) ([^\t\n\x0B\f\r ]+)" ([0-9]{3}) ([0-9]+)'), false)
