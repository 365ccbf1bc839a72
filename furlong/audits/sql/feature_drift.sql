WITH numbers AS (
    SELECT day, meeting_days.season, COLUMNS(
        '^(finish_position|running_number|barrier|age|margin|sp|rating|best_win|prize|avg_earn|roi|.*_percent|.+_weight'
        || '|pos_.*|has_.*|last10_.*|.*_(wins|seconds|thirds)|([^s].*|s[^i].*)_starts)$')::DOUBLE
    FROM typed_runners JOIN meeting_days USING (meeting_id)
    WHERE load_id IS NULL AND day IS NOT NULL
), cells AS MATERIALIZED (
    SELECT feature, season, value, day < DATE '2023-08-01' AS is_baseline
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (day, season))))
), cuts AS (
    SELECT DISTINCT feature, min(value) AS cut
    FROM (
        SELECT DISTINCT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS through,
                        count(*) OVER (PARTITION BY feature) AS size
        FROM cells WHERE is_baseline AND value IS NOT NULL
    ) JOIN range(1, 10) tenths(k) ON 10 * through >= k * size
    GROUP BY feature, k
), binned AS MATERIALIZED (
    SELECT feature, season, is_baseline, len(coalesce(cuts, [])) + 2 AS bins, count(*) AS n,
           CASE WHEN value IS NULL THEN -1 ELSE len([cut FOR cut IN coalesce(cuts, []) IF cut < value]) END AS bin
    FROM cells LEFT JOIN (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY feature) USING (feature)
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT feature, season, bins, unnest(range(-1, bins - 1)) AS bin FROM binned
), shares AS (
    SELECT feature, grid.season, grid.bins, grid.bin,
           sum(n) FILTER (binned.season = grid.season) AS season_rows,
           coalesce(sum(n) FILTER (binned.season = grid.season AND binned.bin = grid.bin), 0) AS bin_rows,
           (bin_rows + 0.5) / (season_rows + 0.5 * grid.bins) AS s,
           (coalesce(sum(n) FILTER (is_baseline AND binned.bin = grid.bin), 0) + 0.5)
               / (sum(n) FILTER (is_baseline) + 0.5 * grid.bins) AS b
    FROM grid JOIN binned USING (feature)
    GROUP BY feature, grid.season, grid.bins, grid.bin
)
SELECT feature, season, season_rows::BIGINT AS starts, (sum(bin_rows) FILTER (bin = -1))::BIGINT AS null_count,
       bins::INT AS bins, sum((s - b) * ln(s / b)) AS stability_index
FROM shares
GROUP BY feature, season, season_rows, bins
