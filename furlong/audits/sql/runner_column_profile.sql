SELECT column_name,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(value = '', n, 0))::BIGINT AS empty_count,
       sum(if(value <> '', n, 0))::BIGINT AS filled_count,
       count(nullif(value, '')) AS distinct_count,
       nullif(max(length(value)), 0)::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       max(if(value <> '', n, 0)) AS top_count
FROM (
    SELECT column_name, value, count(*) AS n
    FROM horse_results UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
GROUP BY column_name
