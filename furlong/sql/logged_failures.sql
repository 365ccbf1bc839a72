SELECT line_id, line.unit, try_cast(line.tries AS INT) AS tries, line.message,
       try_cast(regexp_extract(line.unit, '^\d{4}-\d\d-\d\d$') AS DATE) AS feed_date,
       CASE WHEN feed_date IS NOT NULL THEN 'feed' WHEN slash > 0 THEN 'pages' ELSE 'unknown' END AS stage,
       CASE WHEN slash > 0 THEN left(line.unit, slash - 1) END AS meeting_slug,
       CASE WHEN slash > 0 THEN substr(line.unit, slash + 1) END AS race_slug
FROM (
    SELECT line_id,
           regexp_extract(line_text, '(?s)^Error on ([^\s\p{Z}:]+)(?: after (\d+) tries)?: (.*)$',
               ['unit', 'tries', 'message']) AS line,
           strpos(line['unit'], '/') AS slash
    FROM error_log
)
WHERE line.unit <> ''
