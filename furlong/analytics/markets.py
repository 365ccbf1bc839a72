"""Betting market analysis: price calibration, price movements and returns of simple betting strategies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    every,
    expr,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
)

from furlong.analytics.facts import (
    join_dated_meetings,
    starts,
    start_and_win_aggregates,
)
from furlong.cleaning.runners import apply_rules, form_flag_rules
from furlong.functions.runner import FORM_FLAGS

# Lower bounds of the price bands.
PRICE_BANDS = (1, 2, 3, 5, 8, 13, 21, 51, 101)

_PRICE_QUOTE_PATTERN = r"\$([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]+)?)"


def form_flag_returns(horse_results_df: DataFrame) -> DataFrame:
    """Compute the strike rate and level-stakes return with and without each form flag.

    Starts are pre-aggregated by ``form_letters``, so each distinct string is parsed only once.
    """
    letter_totals_df = (
        starts(horse_results_df, "form_letters")
        .groupBy("form_letters")
        .agg(
            *start_and_win_aggregates(),
            expr("count(price) AS priced"),
            expr("sum(price * int(won)) AS returned"),
        )
    )
    return (
        apply_rules(letter_totals_df, form_flag_rules())
        .unpivot(["starts", "wins", "priced", "returned"], FORM_FLAGS, "flag", "value")
        .groupBy("flag", "value")
        .agg(
            expr("sum(starts) AS starts"),
            expr("sum(wins) AS wins"),
            expr("sum(wins) / sum(starts) AS strike_rate"),
            expr("sum(priced) AS priced_starts"),
            expr("try_divide(sum(returned), sum(priced)) AS return_per_unit"),
        )
    )


def price_calibration(horse_results_df: DataFrame) -> DataFrame:
    """Compare actual and implied wins by price band, over fully priced races with a single winner.

    A race's overround is its sum of 1/price; dividing by it removes the bookmaker's margin.
    """
    price_band = greatest(
        *[
            expr(f"if(price >= {lower_bound}, {lower_bound}, NULL)")
            for lower_bound in PRICE_BANDS
        ]
    )
    race_bands_df = (
        starts(horse_results_df)
        .groupBy("race_id", price_band.alias("band_from"))
        .agg(
            *start_and_win_aggregates(),
            expr("sum(1 / price) AS implied"),
            expr("sum(price * int(won)) AS returned"),
        )
    )
    race_window = Window.partitionBy("race_id")
    is_eligible_race = (F.sum("wins").over(race_window) == 1) & every(
        isnotnull("band_from")
    ).over(race_window)
    return (
        race_bands_df.withColumns(
            {
                "overround": F.sum("implied").over(race_window),
                "qualifies": is_eligible_race,
            }
        )
        .filter("qualifies")
        .groupBy("band_from")
        .agg(
            expr("sum(starts) AS starts"),
            expr("sum(wins) AS wins"),
            expr("sum(implied / overround) AS expected_wins"),
            expr("sum(starts * overround) / sum(starts) AS mean_overround"),
            expr("sum(returned) / sum(starts) AS return_per_unit"),
        )
    )


def price_moves(horse_results_df: DataFrame) -> DataFrame:
    """Compute opening, closing, lowest and highest prices, drift and reversal count for each start with quotes."""
    amounts_sql = "transform(texts, text -> try_cast(replace(text, ',') AS double))"
    prices_sql = f"filter({amounts_sql}, price -> price > 1 AND price < double('inf'))"
    directions_sql = "zip_with(slice(prices, 2, size(prices)), prices, (later, earlier) -> sign(later - earlier))"
    return (
        horse_results_df.withColumn(
            "texts", regexp_extract_all("flucs", lit(_PRICE_QUOTE_PATTERN), 1)
        )
        # Filter via explode: predicate pushdown of a plain filter would parse every list twice.
        .withColumn(
            "prices",
            expr(f"explode(filter(array({prices_sql}), quoted -> size(quoted) > 0))"),
        )
        .withColumn(
            "moves", expr(f"filter({directions_sql}, direction -> direction != 0)")
        )
        .selectExpr(
            "race_id",
            "running_number AS raw_number",
            "size(prices) AS quotes",
            "element_at(prices, 1) AS opening",
            "element_at(prices, -1) AS closing",
            "array_min(prices) AS lowest",
            "array_max(prices) AS highest",
            "closing / opening AS drift",
            "size(filter(moves, (move, i) -> move != get(moves, i - 1))) AS reversals",
        )
    )


def favourite_returns(horse_results_df: DataFrame, meetings_df: DataFrame) -> DataFrame:
    """Compute daily and cumulative returns from staking one unit on the favourite in every race with a winner.

    Equal favourites split the stake, and a dead heat divides the payout.
    """
    price_totals_df = (
        join_dated_meetings(starts(horse_results_df), meetings_df)
        .groupBy("day", "race_id", "price")
        .agg(*start_and_win_aggregates())
    )
    race_payouts_df = price_totals_df.groupBy("day", "race_id").agg(
        expr("sum(wins) AS winners"),
        expr("min_by(price * wins / starts, price) AS payout"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("day")
    return (
        race_payouts_df.filter("winners > 0 AND payout IS NOT NULL")
        .groupBy("day")
        .agg(expr("count(*) AS staked"), expr("sum(payout / winners) AS returned"))
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(cumulative_window)
                for name in ("staked", "returned")
            }
        )
        .withColumn("return_to_date", expr("returned_to_date / staked_to_date"))
    )
