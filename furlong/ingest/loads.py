"""Apply the pending writes in ``race_loads`` and ``runner_loads``. Both jobs are idempotent."""

from pyspark.sql import DataFrame

from furlong.operators.precedence import keep_first, keep_last
from furlong.schemas import (
    HORSE_RESULTS,
    RACE_LOADS,
    RACES,
    RUNNER_LOADS,
    WRITE_ORDER,
    Table,
)
from furlong.sources.months import file_races, default_partition_bytes
from furlong.sources.store import Store, insert_if_absent, upsert

QUARANTINED_RACE_LOADS = Table(
    "quarantined_race_loads", RACE_LOADS.schema, RACE_LOADS.key
)


def apply_race_loads(
    store: Store, loads: DataFrame | None = None, most_unfiled_bytes: int = 32 << 20
) -> None:
    """Insert each new race using the full row from its earliest load. Loads without an id are quarantined.

    A batch spans many months, so partitioning each batch by month would create many small files. New races stay in the
    default partition, which every work list reads, until its size exceeds ``most_unfiled_bytes``.
    """
    loads = store.read(RACE_LOADS) if loads is None else loads
    missing_id_loads = loads.filter("race_id IS NULL OR race_id = ''").dropDuplicates(
        RACE_LOADS.key
    )
    store.commit(
        insert_if_absent(
            RACES, keep_first(loads.filter("race_id != ''"), RACES.key, WRITE_ORDER)
        ),
        insert_if_absent(QUARANTINED_RACE_LOADS, missing_id_loads),
    )
    if default_partition_bytes(store) > most_unfiled_bytes:
        file_races(store)


def get_latest_runner_loads(loads: DataFrame) -> DataFrame:
    """Return the latest load for each runner by write order."""
    return keep_last(loads, HORSE_RESULTS.key, WRITE_ORDER)


def apply_runner_loads(store: Store, loads: DataFrame | None = None) -> None:
    """Upsert each loaded runner using the full row from its latest load. Other runners are unchanged."""
    loads = store.read(RUNNER_LOADS) if loads is None else loads
    store.commit(upsert(HORSE_RESULTS, get_latest_runner_loads(loads)))
