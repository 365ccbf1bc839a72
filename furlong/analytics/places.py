"""Second- and third-place probabilities from win prices (Harville, 1973), in time linear in the field size.

Finishers are sampled without replacement in proportion to 1/price. A runner's probability of finishing third is its
market share times a sum over the pairs of rivals that can precede it. Pairs that include one of the two favourites
are summed directly. For any other pair, with win odds ``x`` and ``y``, the term is ``(2 + x + y) * xy / (1 - xy)``.
This expands to a geometric series in ``xy``, which is at most 1/9, so a few power sums of the odds give the sum
over all such pairs to double precision.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, expr, row_number

from furlong.analytics.facts import starts
from furlong.operators.balance import skew_join
from furlong.sources.scratch import checkpoint

_NUM_SERIES_TERMS = 18


def _compute_market_shares(starts_df: DataFrame) -> DataFrame:
    """Return starts in fully priced races with the market ``share`` of the runner, each top-two favourite and all ``others``."""
    price_window = Window.partitionBy("race_id").orderBy(
        asc_nulls_first("price"), "raw_number"
    )
    favourites_df = (
        starts_df.withColumn("standing", row_number().over(price_window))
        .filter("standing <= 2")
        .groupBy("race_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(standing, raw_number, 1 / price AS weight))) AS leaders"
            )
        )
        .filter("leaders[0].weight IS NOT NULL")
    )
    ranked_df = skew_join(starts_df, favourites_df, "race_id").selectExpr(
        "*", "array_position(leaders.raw_number, raw_number) AS standing"
    )
    # Sum the outsiders directly: subtracting the favourites from the total would lose a tiny remainder to rounding.
    outsider_totals_df = ranked_df.groupBy("race_id").agg(
        expr("sum(if(standing = 0, 1 / price, 0)) AS rest")
    )
    return (
        skew_join(ranked_df, outsider_totals_df, "race_id")
        .selectExpr(
            "*",
            "leaders[0].weight + coalesce(get(leaders, 1).weight, 0) + rest AS book",
        )
        .selectExpr(
            "* EXCEPT (leaders, rest, book)",
            "1 / price / book AS share",
            "leaders[0].weight / book AS favourite",
            "coalesce(get(leaders, 1).weight, 0) / book AS runner_up",
            "rest / book AS others",
        )
    )


def _top_two_term_sql(favourite: str, other_favourite: str) -> str:
    """Build SQL for the probability that this runner and ``favourite`` finish top two, divided by the remaining share.

    The term is multiplied by ``other_favourite``, which is part of the remaining share, so it never exceeds 1.
    """
    top_two_sql = (
        f"{favourite} * (share / ({other_favourite} + others)) + odds * {favourite}"
    )
    return f"if(standing = 0, ({top_two_sql}) * ({other_favourite} / ({other_favourite} + others - share)), 0)"


def place_chances(horse_results_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Compute each start's probability of finishing in each paid place, for fully priced races paying 1 to 3 places."""
    eligible_races_df = races_df.filter("place_winners BETWEEN 1 AND 3").select(
        "race_id", "place_winners"
    )
    starts_df = skew_join(
        starts(horse_results_df).select("race_id", "raw_number", "price", "place"),
        eligible_races_df,
        "race_id",
    )
    terms_df = checkpoint(
        _compute_market_shares(checkpoint(starts_df))
        .selectExpr("*", "if(standing = 0, share / (1 - share), 0) AS odds")
        .selectExpr(
            "*",
            f"{_top_two_term_sql('favourite', 'runner_up')} AS with_favourite",
            f"{_top_two_term_sql('runner_up', 'favourite')} AS with_runner_up",
        )
    )
    race_sums_df = terms_df.groupBy("race_id").agg(
        expr("sum(with_favourite) AS all_with_favourite"),
        expr("sum(with_runner_up) AS all_with_runner_up"),
        *[
            expr(f"sum(pow(odds, {power})) AS power_{power}")
            for power in range(1, 2 * _NUM_SERIES_TERMS + 2)
        ],
    )

    def rival_sum_sql(power: int) -> str:
        return f"(power_{power} - pow(odds, {power}))"

    outsider_pairs_sql = " + ".join(
        f"({rival_sum_sql(m)} * ({rival_sum_sql(m)} + {rival_sum_sql(m + 1)}) - {rival_sum_sql(2 * m)} - {rival_sum_sql(2 * m + 1)})"
        for m in range(_NUM_SERIES_TERMS, 0, -1)
    )
    after_favourite_template = (
        "coalesce(favourite * try_divide({0}, runner_up + others), 0)"
    )
    both_favourites_sql = f"({after_favourite_template.format('runner_up')} + runner_up * favourite / (favourite + others))"
    second_place_sql = f"""if(standing = 1, 0, {after_favourite_template.format("share")})
        + if(standing = 2, 0, runner_up * share / (favourite + others)) + share * {rival_sum_sql(1)}"""
    third_place_sql = f"""if(standing = 0, {both_favourites_sql} * (share / others), 0)
        + if(standing = 1, 0, (all_with_favourite - with_favourite) * (share / runner_up))
        + if(standing = 2, 0, (all_with_runner_up - with_runner_up) * (share / favourite))
        + share * greatest({outsider_pairs_sql}, 0)"""
    return skew_join(terms_df, race_sums_df, "race_id").selectExpr(
        "race_id",
        "raw_number",
        "price",
        "place_winners",
        "share AS win_chance",
        f"{second_place_sql} AS second_chance",
        f"{third_place_sql} AS third_chance",
        """least(win_chance + if(place_winners > 1, second_chance, 0) + if(place_winners > 2, third_chance, 0), 1)
           AS place_chance""",
        "coalesce(place BETWEEN 1 AND place_winners, false) AS placed",
    )
