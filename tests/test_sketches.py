"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from collections import Counter

from furlong.analytics import queries, sketches
from furlong.schemas import HORSE_RESULTS, MEETINGS
from furlong.sources.store import replace
from tests.support import all_starts, make_dataframe, group_rows, collect_rows


def test_approx_distinct_horses_within_error_bound(spark, data_dir):
    runs = all_starts(
        data_dir, "day IS NOT NULL AND trainer IS NOT NULL AND horse IS NOT NULL"
    )
    runs_by_group = group_rows(
        [
            run | {"period": period}
            for run in runs
            for period in (str(run["season"]), "all")
        ],
        "trainer",
        "period",
    )
    estimates = collect_rows(queries.approx_distinct_horses(spark, data_dir))
    assert len(estimates) == len(runs_by_group)
    for row in estimates:
        group_runs = runs_by_group[row["trainer"], row["period"]]
        exact_count = len({run["horse"] for run in group_runs})
        assert row["starts"] == len(group_runs)
        assert abs(row["horses"] - exact_count) <= 0.05 * exact_count


def test_sketch_stays_small_at_high_cardinality(spark, store):
    runners_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS meeting_id", "'yard' AS trainer", "string(id div 2) AS name"
    )
    meetings_df = make_dataframe(
        spark,
        MEETINGS,
        [{"meeting_id": str(n), "date_utc": f"202{n}-01-01"} for n in range(2)],
    )
    store.commit(replace(HORSE_RESULTS, runners_df), replace(MEETINGS, meetings_df))
    sketches_df = sketches.publish_stable_sketches(store)
    assert all(len(row.horses) < 10_000 for row in sketches_df.collect())
    assert all(
        95_000 < row.horses < 105_000
        for row in sketches.estimate_distinct_horses(sketches_df).collect()
    )


def test_approx_price_quantiles_within_rank_error(spark, data_dir):
    priced_runs = all_starts(data_dir, "day IS NOT NULL AND price IS NOT NULL")
    cohort_runs = [
        run | {"state": run["state"] or "unknown", "cohort": cohort}
        for run in priced_runs
        for cohort in ["all"] + ["winners"] * run["won"]
    ]
    runs_by_group = group_rows(cohort_runs, "state", "season", "cohort")
    estimates = collect_rows(queries.approx_price_quantiles(spark, data_dir))
    assert len(estimates) == len(runs_by_group)
    for row in estimates:
        prices = [
            run["price"]
            for run in runs_by_group[row["state"], row["season"], row["cohort"]]
        ]
        assert row["starts"] == len(prices)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (10, 50, 90, 99):
            quantile = row[f"p{percentile}"]
            assert quantile in prices
            assert sum(price < quantile for price in prices) <= (
                percentile + 1
            ) / 100 * len(prices)
            assert sum(price <= quantile for price in prices) >= (
                percentile - 1
            ) / 100 * len(prices)


def test_approx_frequent_connections_within_error_bound(spark, data_dir):
    runs = all_starts(data_dir)
    estimates = group_rows(
        collect_rows(queries.approx_frequent_connections(spark, data_dir)), "role"
    )
    for role in ("trainer", "jockey", "sire"):
        exact = Counter(run[role] for run in runs if run[role] is not None)
        total = exact.total()
        assert {name for name in exact if exact[name] >= 0.005 * total} <= {
            row["name"] for row in estimates[role,]
        }
        for row in estimates[role,]:
            assert row["role_starts"] == total
            assert exact[row["name"]] >= 0.0025 * total
            assert abs(row["estimated_starts"] - exact[row["name"]]) <= 0.0025 * total


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    runners_df = spark.range(400_000).selectExpr(
        "if(id % 200 = 0, 'busy', if(id % 500 = 1, 'quiet', string(id))) AS trainer"
    )
    (frequent_item,) = sketches.find_frequent_connections(
        runners_df.to(HORSE_RESULTS.schema)
    ).collect()
    assert frequent_item.name == "busy"
    assert abs(frequent_item.estimated_starts - 2_000) <= 200
