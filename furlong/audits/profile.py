"""Column profiling and parse failure audits for the raw runner data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_substr, upper, when

from furlong.cleaning.runners import MONEY_COLUMNS, RATE_COLUMNS
from furlong.functions import runner
from furlong.functions.numbers import (
    abbreviated_dollars,
    fraction,
    integer,
    number,
    ordinal,
)
from furlong.operators.reshape import value_counts
from furlong.schemas import RECORD_COLUMNS

# The parser that the cleaner applies to each column. Each returns null for unparseable text.
_COLUMN_PARSERS: list[tuple[list[str], Callable[[str], Column]]] = [
    (RECORD_COLUMNS, runner.record_counts),
    (["finish_position", "position_400m", "position_800m"], ordinal),
    (["running_number"], runner.running_number),
    (["barrier"], integer),
    (["age"], runner.age_in_years),
    (["weight"], runner.allotted_weight),
    (["margin"], runner.lengths),
    (["sp", "rating"], number),
    (["best_win"], runner.quoted_odds),
    (MONEY_COLUMNS, abbreviated_dollars),
    (RATE_COLUMNS, fraction),
    (["last_10"], lambda text: regexp_substr(upper(text), lit("[0-9FLX]"))),
]


def profile_columns(df: DataFrame) -> DataFrame:
    """Count null, empty and non-empty values per string column.

    Also report the distinct count, maximum length and mode of the non-empty values.
    """
    non_empty_filter = "FILTER (WHERE text != '')"
    return (
        value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(
            expr("sum(if(text IS NULL, count, 0)) AS null_count"),
            expr("sum(if(text = '', count, 0)) AS empty_count"),
            expr("sum(if(text != '', count, 0)) AS filled_count"),
            expr(f"count(*) {non_empty_filter} AS distinct_count"),
            expr(f"max(length(text)) {non_empty_filter} AS max_length"),
            expr(f"min_by(text, struct(-count, text)) {non_empty_filter} AS top_value"),
            expr("max(if(text != '', count, 0)) AS top_count"),
        )
    )


def find_parse_losses(horse_results: DataFrame) -> DataFrame:
    """Find raw values that the cleaner silently converts to null or zero, with their row counts.

    Values are aggregated first so that each distinct value is parsed once. Winners' margins are never parsed.
    """
    non_winner_margin = when(~ordinal("finish_position").eqNullSafe(1), col("margin"))
    raw_value_counts = value_counts(
        horse_results.withColumn("margin", non_winner_margin),
        [column for columns, _ in _COLUMN_PARSERS for column in columns],
    )
    failure_conditions = [
        when(col("column_name").isin(columns), parser("text").isNull())
        for columns, parser in _COLUMN_PARSERS
    ]
    failure_counts = raw_value_counts.filter("text != ''").withColumn(
        "row_count", when(coalesce(*failure_conditions), col("count"))
    )
    return failure_counts.filter("row_count > 0").selectExpr(
        "column_name", "text AS raw_text", "row_count"
    )
