"""Elo ratings, updated monthly from each horse's result against every opponent.

Each month's entries are shuffled twice: by horse to look up the rating, and by race to collect opponent ratings. Each
entry then holds a contribution to its horse's new rating, tagged with the next month in which that horse races. No step
uses its input twice, so a span of several months runs as one query plan, and ratings are written only between spans.

A skewed month, in which one race or horse has too many rows for a window partition, is computed with equivalent
aggregations and joins that Spark can split across tasks. That path distributes a field's ratings over neighbouring grid
points using Lagrange interpolation weights. The expected score is smooth enough in the opponent's rating that the grid
reproduces the sum over all opponents to about twelve digits, at a cost linear in the field size.
"""

import math
from collections.abc import Iterator
from itertools import batched, groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lead,
    struct,
    zeroifnull,
)

from furlong.analytics.facts import join_dated_meetings, starts
from furlong.graphs.fields import FIELD_SIZE_SKEW_THRESHOLD, placings
from furlong.operators.balance import skew_join
from furlong.schemas import build_schema
from furlong.sources.scratch import create_scratch_folder, stage

_INITIAL_RATING = 1500.0
_K_FACTOR = 32
_ELO_SCALE = 400

_GRID_STEP = 10
_GRID_NEIGHBOURS = range(-3, 5)

_RACE_COLUMNS = ["race_id", "day"]
_ENTRY_COLUMNS = [
    *_RACE_COLUMNS,
    "horse",
    "month",
    "next_month",
    "score",
    "field_size",
    "races",
    "races_rated",
]

# Per-horse state between spans. Like all intermediate ratings, ``gain`` and ``peak`` are relative to the initial rating.
_RATING_STATE_SCHEMA = build_schema(
    "horse, next_month, races_rated bigint, gain double, peak double"
)

# ``rivals`` includes the horse itself. Its actual and expected scores against itself are both 0.5 and cancel out.
_RATING_CHANGE_SQL = f"""
    {_K_FACTOR} * (score - aggregate(rivals, 0D, (expected, rival) ->
        expected + rival.weight / (1 + exp((rival.point - rating) * ln(10) / {_ELO_SCALE}))
    )) / (field_size - 1)"""


def _entries(horse_results: DataFrame, meetings: DataFrame) -> DataFrame:
    """Compute each horse's ``score`` per race: 1 per horse beaten and 0.5 per horse tied, including itself."""
    contested = placings(
        join_dated_meetings(starts(horse_results), meetings), _RACE_COLUMNS
    ).filter("field_size > 1")
    entries = contested.selectExpr(
        *_RACE_COLUMNS,
        "horse",
        "date_format(day, 'yyyy-MM') AS month",
        "behind + tied / 2 AS score",
        "field_size",
    )
    monthly_counts = entries.groupBy("horse", "month").agg(count("*").alias("races"))
    horse_window = Window.partitionBy("horse")
    horse_months = monthly_counts.withColumns(
        {
            "next_month": lead("month").over(horse_window.orderBy("month")),
            "races_rated": F.sum("races").over(horse_window),
        }
    )
    return skew_join(entries, horse_months, ["horse", "month"])


def _plan_month_spans(
    entries: DataFrame, max_months: int, max_window_rows: int
) -> Iterator[tuple[tuple[str, ...], bool]]:
    """Yield ``(months, is_skewed)`` for each span in chronological order. Each skewed month gets its own span."""
    month_flags = (
        entries.groupBy("month")
        .agg(F.max(greatest("field_size", "races")) > max_window_rows)
        .collect()
    )
    for is_skewed, month_group in groupby(sorted(month_flags), lambda row: row[1]):
        for span in batched(
            (month for month, _ in month_group), 1 if is_skewed else max_months
        ):
            yield span, is_skewed


def _attach_rivals_by_window(
    contributions: DataFrame, entries: DataFrame, month: str
) -> DataFrame:
    """Add ``rating``, ``peak`` and ``rivals`` using windows, carrying forward ``contributions`` not consumed this month."""
    total_gain_sql = "sum(gain) OVER (PARTITION BY horse)"
    rated = contributions.unionByName(entries).selectExpr(
        "* EXCEPT (peak)",
        f"zeroifnull({total_gain_sql}) AS rating",
        f"greatest({total_gain_sql}, max(peak) OVER (PARTITION BY horse)) AS peak",
    )
    rivals_sql = "collect_list(struct(rating AS point, 1D AS weight)) OVER (PARTITION BY race_id, day) AS rivals"
    return rated.filter(f"next_month IS DISTINCT FROM '{month}'").selectExpr(
        "*", rivals_sql
    )


def _grid_points_sql() -> str:
    """Build SQL for the grid points and interpolation weights of a ``rating`` that is ``offset`` steps from ``cell``."""

    def build_weight_sql(point: int) -> str:
        other_points = [other for other in _GRID_NEIGHBOURS if other != point]
        numerator = " * ".join(f"(offset - {other})" for other in other_points)
        return f"{numerator} / {math.prod(point - other for other in other_points)}"

    points_sql = ", ".join(
        f"(cell + {point}) * {_GRID_STEP}, {build_weight_sql(point)}"
        for point in _GRID_NEIGHBOURS
    )
    return f"stack({len(_GRID_NEIGHBOURS)}, {points_sql}) AS (point, weight)"


def _attach_rivals_by_join(rating_state: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``rating``, ``peak`` and ``rivals`` using joins that tolerate skewed horse and race keys."""
    opening_ratings = rating_state.select("horse", "gain", "peak")
    rated = skew_join(
        entries.select(*_ENTRY_COLUMNS), opening_ratings, "horse", "left"
    ).withColumn("rating", zeroifnull("gain"))
    grids = (
        rated.selectExpr(
            *_RACE_COLUMNS,
            f"floor(rating / {_GRID_STEP}) AS cell",
            f"rating / {_GRID_STEP} - cell AS offset",
        )
        .selectExpr(*_RACE_COLUMNS, _grid_points_sql())
        .groupBy(*_RACE_COLUMNS, "point")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*_RACE_COLUMNS)
        .agg(collect_list(struct("point", "weight")).alias("rivals"))
    )
    return skew_join(rated, grids, _RACE_COLUMNS)


def _update_ratings_for_span(
    rating_state: DataFrame,
    entries: DataFrame,
    months: tuple[str, ...],
    is_skewed: bool,
) -> DataFrame:
    """Return the updated rating state of the horses that race in ``months``."""
    # Use the horse as a placeholder race_id, so each state row has its own window partition until it is consumed.
    contributions = (
        rating_state.filter(col("next_month") <= months[-1])
        .withColumn("race_id", col("horse"))
        .to(entries.schema)
    )
    for month in months:
        month_entries = entries.filter(f"month = '{month}'")
        with_rivals = (
            _attach_rivals_by_join(contributions, month_entries)
            if is_skewed
            else _attach_rivals_by_window(contributions, month_entries, month)
        )
        contributions = with_rivals.selectExpr(
            *_ENTRY_COLUMNS,
            f"if(month = '{month}', rating / races + {_RATING_CHANGE_SQL}, gain) AS gain",
            "peak",
        )
    aggregates = expr("sum(gain) AS gain"), expr(
        "greatest(sum(gain), max(peak)) AS peak"
    )
    return contributions.groupBy("horse", "next_month", "races_rated").agg(*aggregates)


def compute_elo_ratings(
    horse_results: DataFrame,
    meetings: DataFrame,
    months_per_span: int = 6,
    max_window_rows: int = FIELD_SIZE_SKEW_THRESHOLD,
) -> DataFrame:
    """Compute each horse's final ``rating``, its ``peak_rating`` after any month it raced in, and its ``races_rated``.

    A race changes a rating by the K factor times the mean of actual minus expected score across opponents. All races
    in a month use the ratings from the start of that month. Neither tuning parameter affects the result: at most
    ``months_per_span`` months are recomputed after an executor is lost, and a month is treated as skewed if any race
    or horse has more than ``max_window_rows`` rows in it.
    """
    spark = horse_results.sparkSession
    staged_entries = stage(
        _entries(horse_results, meetings).hint("rebalance", "month"),
        partitioned_by="month",
    )
    entries = staged_entries.selectExpr(
        *_ENTRY_COLUMNS, "double(NULL) AS gain", "double(NULL) AS peak"
    )
    state_dir = create_scratch_folder(spark, "ratings")
    state_paths = []
    for months, is_skewed in _plan_month_spans(
        staged_entries, months_per_span, max_window_rows
    ):
        rating_state = spark.read.schema(_RATING_STATE_SCHEMA).parquet(
            *state_paths[-1:]
        )
        # Coalesce the carried-forward state, or its file count would grow with every span.
        unchanged_state = rating_state.filter(col("next_month") > months[-1]).coalesce(
            max(len(rating_state.inputFiles()) // 2, 1)
        )
        state_paths.append(f"{state_dir}/{months[-1]}")
        _update_ratings_for_span(rating_state, entries, months, is_skewed).unionByName(
            unchanged_state
        ).write.parquet(state_paths[-1])
    final_state = (
        spark.read.schema(_RATING_STATE_SCHEMA)
        .parquet(*state_paths)
        .filter("next_month IS NULL")
    )
    return final_state.selectExpr(
        "horse",
        f"{_INITIAL_RATING}D + gain AS rating",
        f"{_INITIAL_RATING}D + peak AS peak_rating",
        "races_rated",
    )
