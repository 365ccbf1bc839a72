"""Runner cleaning: parse 59 string columns into 151 typed features, with no shuffle or Python UDFs.

Each ``FeatureRules`` handles one group of columns and can be applied independently. ``5`` and ``5e`` both parse
to number 5, so clean rows stay keyed by ``raw_number``, the original running number.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from furlong.cleaning.price_gate import validate_prices
from furlong.functions import runner
from furlong.functions.numbers import (
    abbreviated_dollars,
    fraction,
    integer,
    number,
    ordinal,
)
from furlong.functions.text import blank_to_null, fold_case, remove
from furlong.operators.ordered import OrderedGroups
from furlong.schemas import (
    EXTRA_COLUMNS,
    HORSE_RESULTS,
    RECORD_COLUMNS,
    Table,
    build_schema,
)
from furlong.sources.store import Store

RUNNER_KEY = ["race_id", "raw_number"]

MONEY_COLUMNS = ["prize", "avg_earn"]
RATE_COLUMNS = ["win_percent", "place_percent", "tj_win_percent", "roi"]
_NAME_COLUMNS = ["name", "sex", "trainer", "jockey", "sire", "dam"]
_FREE_TEXT_COLUMNS = [
    "meeting_id",
    "weight",
    *EXTRA_COLUMNS,
    "form_letters",
    "last_race",
    "last_win",
]

CLEAN_RUNNERS = Table(
    "clean_horse_results",
    build_schema(
        """meeting_id, race_id, finish_position int, running_number int, name, barrier int, age int, sex,
        trainer, jockey, weight, sire, dam, margin double, sp double""",
        *EXTRA_COLUMNS,
        """form_letters, rating double, last_race, best_win double, prize double, avg_earn double, last_win,
        win_percent double, place_percent double, tj_win_percent double, roi double,
        is_emergency_runner boolean, original_weight double, adjusted_weight double, pos_400 int,
        pos_800 int""",
        *[f"{flag} int" for flag in runner.FORM_FLAGS],
        *[
            f"{record}_{part} int"
            for record in RECORD_COLUMNS
            for part in runner.RECORD_PARTS
        ],
        """last10_wavg_pos double, last10_last_pos int, last10_best_pos int, last10_top5 int,
        last10_runs_since_spell int, raw_number""",
    ),
    RUNNER_KEY,
)


def with_raw_number(results_df: DataFrame) -> DataFrame:
    """Copy the original running number to ``raw_number``, which identifies a runner within its race."""
    return results_df.withColumn("raw_number", col("running_number"))


class FeatureRules(NamedTuple):
    """Column expressions for a group of ``features`` and the ``shared`` intermediate columns they depend on."""

    features: dict[str, Column]
    shared: dict[str, Column] = {}


def result_rules() -> FeatureRules:
    """Return the rules for the result columns. A winner's margin is always 0, and a missing rating defaults to 0."""
    features = {
        "finish_position": col("_place"),
        "running_number": runner.running_number("running_number"),
        "is_emergency_runner": runner.is_emergency("running_number"),
        "barrier": integer("barrier"),
        "age": runner.age_in_years("age"),
        "original_weight": runner.allotted_weight("weight"),
        "adjusted_weight": runner.parse_carried_weight("weight"),
        "pos_400": ordinal("position_400m"),
        "pos_800": ordinal("position_800m"),
        "margin": when(col("_place") == 1, 0.0).otherwise(runner.lengths("margin")),
        "sp": number("sp"),
        "rating": zeroifnull(number("rating")),
        "best_win": runner.quoted_odds("best_win"),
    }
    return FeatureRules(features, {"_place": ordinal("finish_position")})


def form_flag_rules() -> FeatureRules:
    """Return rules that derive a 0/1 flag for each possible ``form_letters`` code."""
    return FeatureRules(
        runner.extract_form_flags("_codes"),
        {"_codes": runner.normalise_form_codes("form_letters")},
    )


def record_rules(records: Sequence[str] = RECORD_COLUMNS) -> FeatureRules:
    """Return rules that split each form record into starts, wins, seconds and thirds, or zeros if unparseable."""
    features = {
        f"{record}_{part}": F.expr(f"coalesce(_{record}[{index}], 0)")
        for record in records
        for index, part in enumerate(runner.RECORD_PARTS)
    }
    return FeatureRules(
        features, {f"_{record}": runner.record_counts(record) for record in records}
    )


def recent_form_rules() -> FeatureRules:
    """Return rules that summarise ``last_10``, weighting the average by recency. Runners with no runs get zeros."""
    weighted_sum = "aggregate(transform(_scores, (score, i) -> score * (i + 1L)), 0L, (sum, x) -> sum + x)"
    total_weight = "size(_scores) * (size(_scores) + 1L) / 2"
    features = {
        "last10_wavg_pos": F.expr(
            f"coalesce(try_divide({weighted_sum}, {total_weight}), 0D)"
        ),
        "last10_last_pos": F.expr("coalesce(try_element_at(_scores, -1), 0)"),
        "last10_best_pos": F.expr("coalesce(array_min(_scores), 0)"),
        "last10_top5": F.expr("size(filter(_scores, score -> score <= 5))"),
        "last10_runs_since_spell": runner.count_runs_since_spell("last_10"),
    }
    return FeatureRules(features, {"_scores": runner.parse_finish_scores("last_10")})


def earnings_rules() -> FeatureRules:
    """Return rules that parse earnings into dollars and percentages into fractions."""
    money_features = {name: abbreviated_dollars(name) for name in MONEY_COLUMNS}
    return FeatureRules(
        money_features | {name: fraction(name) for name in RATE_COLUMNS}
    )


def extra_rules() -> FeatureRules:
    """Return rules that parse the sire statistics and last race, which the clean table keeps as raw strings.

    A missing sire rate is null here, not 0, because rows from an earlier loader have no ``sire_all``.
    """
    rates = {
        f"{name}_rate": number(remove(name, "%")) / 100
        for name in ("sire_all", "sire_dry", "sire_wet")
    }
    last_race = {
        f"last_race_{part}": value
        for part, value in runner.parse_last_race("last_race").items()
    }
    return FeatureRules(
        rates | {"sire_start_count": integer(remove("sire_starts", ","))} | last_race
    )


def text_rules() -> FeatureRules:
    """Return the rules for string columns: convert empty strings to null and lowercase names."""
    return FeatureRules(
        {name: fold_case(name) for name in _NAME_COLUMNS}
        | {name: blank_to_null(name) for name in _FREE_TEXT_COLUMNS}
    )


def apply_rules(runners_df: DataFrame, *rule_sets: FeatureRules) -> DataFrame:
    """Add or replace the features of all rule sets at once, which is twice as fast as applying them sequentially."""
    shared = {name: expr for rules in rule_sets for name, expr in rules.shared.items()}
    features = {
        name: expr for rules in rule_sets for name, expr in rules.features.items()
    }
    return runners_df.withColumns(shared).withColumns(features).drop(*shared)


def clean_runners(results_df: DataFrame) -> DataFrame:
    """Build the clean runners table. Columns outside the raw schema are passed through after the clean columns."""
    rules = (
        result_rules(),
        form_flag_rules(),
        record_rules(),
        recent_form_rules(),
        earnings_rules(),
        text_rules(),
    )
    passthrough_schema = results_df.drop(*HORSE_RESULTS.columns).schema
    return apply_rules(with_raw_number(results_df), *rules).to(
        build_schema(CLEAN_RUNNERS.schema, passthrough_schema)
    )


def parse_numeric_form(results_df: DataFrame, records: Sequence[str]) -> DataFrame:
    """Parse the results, recent form, earnings and only the form records listed in ``records``."""
    rules = result_rules(), record_rules(records), recent_form_rules(), earnings_rules()
    return apply_rules(with_raw_number(results_df), *rules)


def publish_runners(
    raw_store: Store, clean_store: Store, strict: bool = False
) -> DataFrame:
    """Overwrite and return the clean runners table. If ``strict``, an unparseable price fails the job instead."""
    if strict:
        validate_prices(raw_store, clean_store)
    return clean_store.publish(
        CLEAN_RUNNERS, clean_runners(raw_store.read(HORSE_RESULTS, spread=True))
    )


def win_percent_frequencies(results_df: DataFrame) -> DataFrame:
    """Count the runners for each cleaned career win rate, ranked by descending frequency."""
    rates_df = (
        results_df.groupBy("win_percent")
        .count()
        .groupBy(fraction("win_percent").alias("win_percent"))
        .agg(F.sum("count").alias("runner_count"))
        .filter("win_percent IS NOT NULL")
    )
    ranking = OrderedGroups.by(
        rates_df.withColumn("rarity", -col("runner_count")),
        [],
        ["rarity", "win_percent"],
    )
    ranked_df = ranking.with_running_total("position", lit(1)).rows()
    return ranked_df.selectExpr(
        "int(position) AS position", "win_percent", "runner_count"
    )
