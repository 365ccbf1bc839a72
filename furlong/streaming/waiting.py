"""Track races whose pages arrived before their feed listing or outside the period. They are loaded once listed.

A pending race is indexed by its ``awaited`` keys: its race ID and, if known, its meeting ID. Each batch looks up only
the IDs in ``races`` and ``meetings`` files added since the previous batch, regardless of how many races are pending.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.operators.keys import KeyFilter
from furlong.operators.reshape import union_all
from furlong.period import Period
from furlong.schemas import MEETINGS, RACES, Table, build_schema
from furlong.sources.folders import location_of
from furlong.sources.store import Store, TableWrite, replace
from furlong.streaming.supply import build_replacement_write

PENDING_RACES = Table(
    "waiting_races", build_schema("awaited, race_id"), ["awaited", "race_id"]
)

# The period and files that all pending races have already been checked against.
_PENDING_RACES_CHECKED = Table(
    "waiting_races_checked", build_schema("against"), ["against"]
)


def _awaited_key_sql(table: Table) -> str:
    return f"'{table.name} ' || {table.key[0]} AS awaited"


class PendingRaces:
    """A snapshot of pending races at the start of a batch. ``due`` holds those that may now be listed."""

    def __init__(self, store: Store, period: Period):
        self._checked = {
            entry
            for entry, in store.read(_PENDING_RACES_CHECKED, missing_ok=True).collect()
        }
        self._current, new_key_dfs = {repr(period)}, []
        for table in (RACES, MEETINGS):
            files = set(store.read(table, missing_ok=True).inputFiles())
            self._current |= files
            if new_files := files - self._checked:
                new_rows = store.spark.read.schema(table.schema).parquet(
                    *map(location_of, new_files)
                )
                new_key_dfs.append(new_rows.selectExpr(_awaited_key_sql(table)))
        self.due = store.read(PENDING_RACES, missing_ok=True)
        if repr(period) in self._checked:
            self.due = (
                KeyFilter(union_all(new_key_dfs), ["awaited"]).matching(self.due)
                if new_key_dfs
                else self.due.limit(0)
            )

    def writes(
        self, race_ids: DataFrame, races: DataFrame, listed_keys: KeyFilter
    ) -> list[TableWrite]:
        """Build the writes that mark each of ``race_ids`` as pending only if it is not in ``listed_keys``.

        ``race_ids`` must include every race in ``due``. ``races`` holds the stored rows for those IDs.
        """
        candidates = race_ids.selectExpr(_awaited_key_sql(RACES), "race_id").union(
            races.filter("meeting_id IS NOT NULL").selectExpr(
                _awaited_key_sql(MEETINGS), "race_id"
            )
        )
        writes = [
            build_replacement_write(
                PENDING_RACES,
                candidates.unionByName(self.due).distinct(),
                listed_keys.others(candidates),
            )
        ]
        if self._current != self._checked:
            checked_df = race_ids.sparkSession.createDataFrame(
                pa.table({"against": sorted(self._current)})
            )
            writes.append(replace(_PENDING_RACES_CHECKED, checked_df.coalesce(1)))
        return writes
