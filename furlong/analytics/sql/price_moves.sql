WITH quoted AS (
    SELECT race_id, running_number AS raw_number,
           [amount FOR amount IN [regexp_replace(quote, '[$,]', '', 'g')::DOUBLE
                                  FOR quote IN regexp_extract_all(flucs, '\$\d+(?:,\d{3})*(?:\.\d+)?')]
            IF amount > 1] AS prices
    FROM horse_results
), walked AS (
    SELECT *, array_to_string([CASE WHEN price < prices[i + 1] THEN 'u' WHEN price > prices[i + 1] THEN 'd' ELSE '' END
                               FOR price, i IN prices], '') AS steps
    FROM quoted
)
SELECT race_id, raw_number, len(prices)::INT AS quotes, prices[1] AS opening, prices[-1] AS closing,
       list_min(prices) AS lowest, list_max(prices) AS highest, closing / opening AS drift,
       greatest(len(regexp_extract_all(steps, 'u+|d+')) - 1, 0)::INT AS reversals
FROM walked
WHERE len(prices) > 0
