"""Walk-forward backtest of betting on every runner with positive expected value under the model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from furlong.models import win_probability
from furlong.operators.balance import skew_join
from furlong.operators.reshape import union_all
from furlong.schemas import Table, build_schema
from furlong.sources.scratch import stage
from furlong.sources.store import Store

FIRST_SEASON = 2020

BET_LEDGER = Table(
    "bet_ledger",
    build_schema(
        """race_id, raw_number, day date, season int, price double, won boolean, win_probability double, stake int,
        returned double, profit_to_date double"""
    ),
    ["race_id", "raw_number"],
)

_RACE_KEY = ["race_id", "day"]


def settle_bets(predictions: DataFrame) -> DataFrame:
    """Stake one unit where ``win_probability`` times ``price`` exceeds 1. A dead heat divides the payout."""
    winner_counts = predictions.groupBy(*_RACE_KEY).agg(
        count_if("won").alias("winners")
    )
    bets = skew_join(predictions, winner_counts, _RACE_KEY).selectExpr(
        "* EXCEPT (winners)",
        "if(win_probability * price > 1, 1, 0) AS stake",
        "if(stake = 1 AND won, price / winners, 0) AS returned",
    )
    daily_profit = bets.groupBy("day").agg(expr("sum(returned - stake) AS profit"))
    # There is only one row per calendar day, so an unpartitioned window is safe.
    cumulative_profit = daily_profit.select(
        "day", F.sum("profit").over(Window.orderBy("day")).alias("profit_to_date")
    )
    return skew_join(bets, cumulative_profit, "day")


def backtest(store: Store, first_season: int = FIRST_SEASON) -> DataFrame:
    """Overwrite and return the ledger from ``first_season`` on, training each season's model on earlier seasons."""
    cards = stage(
        win_probability.race_cards(store, field=_RACE_KEY).hint("rebalance", "season"),
        partitioned_by="season",
    )
    seasons = [
        row.season
        for row in cards.filter(col("season") >= first_season)
        .select("season")
        .distinct()
        .collect()
    ]
    scored_seasons = [
        win_probability.with_odds(
            cards.filter(col("season") == season),
            win_probability.fit(cards.filter(col("season") < season)),
        )
        for season in sorted(seasons) or [first_season]
    ]
    return store.publish(
        BET_LEDGER,
        settle_bets(
            win_probability.normalise_odds(union_all(scored_seasons), _RACE_KEY)
        ),
    )
