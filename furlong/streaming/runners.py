"""Tables maintained from the runner load stream. The latest load per runner wins, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from furlong.cleaning.runners import (
    CLEAN_RUNNERS,
    RUNNER_KEY,
    clean_runners,
    with_raw_number,
)
from furlong.functions.numbers import ordinal
from furlong.functions.text import fold_case
from furlong.ingest.loads import get_latest_runner_loads
from furlong.operators.keys import KeyFilter
from furlong.schemas import (
    HORSE_RESULTS,
    LOAD_METADATA,
    RUNNER_LOADS,
    WRITE_ORDER,
    Table,
    build_schema,
)
from furlong.sources.scratch import checkpoint
from furlong.sources.store import Store, replace, upsert
from furlong.streaming.runner import Source, start

# Rows that predate the stream have null load metadata, so any load supersedes them.
LIVE_RUNNERS = Table(
    "live_clean_horse_results",
    build_schema(CLEAN_RUNNERS.schema, LOAD_METADATA),
    RUNNER_KEY,
)

TRAINER_TOTALS = Table(
    "trainer_totals",
    build_schema("trainer, starts bigint, wins bigint, top3 bigint"),
    ["trainer"],
)

# Each runner's current contribution to the totals, stored so that a correction can retract it.
COUNTED_STARTS = Table(
    "trainer_totals_starts",
    build_schema(*RUNNER_KEY, "trainer, place int", LOAD_METADATA),
    RUNNER_KEY,
)


def _read_unstamped_runners(store: Store, spread: bool = False) -> DataFrame:
    return store.read(HORSE_RESULTS, spread=spread).to(RUNNER_LOADS.schema)


def _get_newer_loads(
    loads: DataFrame, store: Store, table: Table, *old_columns: str
) -> DataFrame:
    """Return each runner's latest load if newer than its ``table`` row, with that row's ``old_columns`` in ``old``."""
    latest = checkpoint(with_raw_number(get_latest_runner_loads(loads)))
    existing = store.lookup(table, KeyFilter(latest, RUNNER_KEY))
    old_versions = existing.select(
        *RUNNER_KEY, struct(*WRITE_ORDER, *old_columns).alias("old")
    )
    joined = latest.join(old_versions, RUNNER_KEY, "left")
    return joined.filter("(landed_at, load_id) > (old.landed_at, old.load_id)")


def apply_to_clean_runners(store: Store, loads: DataFrame) -> None:
    """Clean and upsert the loads that are newer than the existing rows."""
    newer_loads = _get_newer_loads(loads, store, LIVE_RUNNERS).to(RUNNER_LOADS.schema)
    store.commit(upsert(LIVE_RUNNERS, clean_runners(newer_loads)))


def stream_clean_runners(
    store: Store, runner_loads: Source, every: str | None = None
) -> StreamingQuery:
    """Stream updates to ``live_clean_horse_results``, bootstrapping it from the stored runners on the first run."""
    if not store.has(LIVE_RUNNERS):
        store.commit(
            replace(
                LIVE_RUNNERS, clean_runners(_read_unstamped_runners(store, spread=True))
            )
        )
    return start(
        runner_loads,
        store,
        "clean_runners",
        partial(apply_to_clean_runners, store),
        every,
    )


def _normalize_starts(runners: DataFrame) -> DataFrame:
    return runners.withColumns(
        {"trainer": fold_case("trainer"), "place": ordinal("finish_position")}
    )


def _aggregate_trainer_totals(signed_starts: DataFrame) -> DataFrame:
    return (
        signed_starts.filter("trainer IS NOT NULL")
        .groupBy("trainer")
        .agg(
            expr("sum(sign) AS starts"),
            expr("sum(if(place = 1, sign, 0)) AS wins"),
            expr("sum(if(place BETWEEN 1 AND 3, sign, 0)) AS top3"),
        )
    )


def apply_to_trainer_totals(store: Store, loads: DataFrame) -> None:
    """Add newer loads to the totals and retract the rows they supersede, rewriting only the affected trainers."""
    changes = checkpoint(
        _normalize_starts(
            _get_newer_loads(loads, store, COUNTED_STARTS, "trainer", "place")
        )
    )
    signed_starts_sql = "stack(2, trainer, place, 1, old.trainer, old.place, -1) AS (trainer, place, sign)"
    deltas = _aggregate_trainer_totals(changes.selectExpr(signed_starts_sql))
    totals = (
        store.lookup(TRAINER_TOTALS, KeyFilter(deltas, ["trainer"]))
        .unionByName(deltas)
        .groupBy("trainer")
        .agg(*[F.sum(name).alias(name) for name in TRAINER_TOTALS.value_columns])
        .withColumn("gone", expr("starts = 0"))
    )
    store.commit(
        upsert(COUNTED_STARTS, changes),
        upsert(TRAINER_TOTALS, totals, withdrawn="gone"),
    )


def stream_trainer_totals(
    store: Store, runner_loads: Source, every: str | None = None
) -> StreamingQuery:
    """Stream updates to ``trainer_totals``, bootstrapping it from the stored runners on the first run."""
    if not store.has(TRAINER_TOTALS):
        initial_starts = _normalize_starts(
            with_raw_number(_read_unstamped_runners(store))
        )
        totals = _aggregate_trainer_totals(initial_starts.withColumn("sign", lit(1)))
        store.commit(
            replace(COUNTED_STARTS, initial_starts), replace(TRAINER_TOTALS, totals)
        )

    def prune_columns(loads: DataFrame) -> DataFrame:
        return loads.select(
            *HORSE_RESULTS.key, *WRITE_ORDER, "trainer", "finish_position"
        )

    return start(
        runner_loads,
        store,
        "trainer_totals",
        partial(apply_to_trainer_totals, store),
        every,
        prune_columns,
    )
