"""Reconcile a raw table when late-arriving data invalidates earlier streaming writes.

A late attempt with a lower number can change or remove a run's rows, so the stream tracks which keys it
wrote and which run they came from. For every key affected by a batch, it recomputes and upserts the
correct row, and retracts rows that are no longer valid.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from furlong.operators.keys import KeyFilter
from furlong.schemas import Table, build_schema
from furlong.sources.scratch import checkpoint
from furlong.sources.store import Store, TableWrite, insert_if_absent, upsert


def _union_lapsed_keys(
    current: DataFrame, previous: DataFrame, key: list[str]
) -> DataFrame:
    """Return ``current`` plus the keys found only in ``previous``, flagging those keys as ``lapsed``."""
    flagged = current.withColumn("lapsed", lit(False))
    return flagged.join(previous.select(*key), key, "full").fillna(
        True, subset=["lapsed"]
    )


@dataclass(frozen=True)
class StreamTargetTable:
    """A raw table written by a stream. ``origin`` lists the lineage columns that identify a row's source run."""

    table: Table
    origin: str
    overwrites_stored_rows: bool = False

    @property
    def origins(self) -> Table:
        """The lineage table for keys written by the stream."""
        return Table(
            f"{self.table.name}_origins",
            build_schema(*self.table.key, self.origin),
            self.table.key,
        )

    @property
    def displaced(self) -> Table:
        """The backup table of pre-existing rows that the stream overwrote and may need to restore."""
        return replace(self.table, name=f"{self.table.name}_displaced")

    def supplied_rows(self, store: Store) -> DataFrame:
        """Return the rows written by the stream, with their lineage columns."""
        origins = store.read(self.origins, missing_ok=True)
        return (
            store.read(self.table)
            .join(origins, self.table.key)
            .to(build_schema(self.table.schema, self.origin))
        )

    def writes(
        self, store: Store, affected_keys: KeyFilter, updates: DataFrame
    ) -> list[TableWrite]:
        """Build the writes that replace all of the stream's rows for ``affected_keys`` with ``updates``."""
        key = self.table.key
        stream_keys = store.lookup(self.origins, affected_keys)
        existing = store.lookup(self.table, affected_keys)
        external_rows = existing.join(stream_keys, key, "left_anti")
        if not self.overwrites_stored_rows:
            changes = checkpoint(
                _union_lapsed_keys(
                    updates.join(external_rows, key, "left_anti"), stream_keys, key
                )
            )
            return [
                upsert(table, changes, withdrawn="lapsed")
                for table in (self.table, self.origins)
            ]

        changes = checkpoint(_union_lapsed_keys(updates, stream_keys, key))
        restored = store.lookup(self.displaced, affected_keys).join(
            changes.filter("lapsed"), key, "left_semi"
        )
        target_changes = changes.join(restored, key, "left_anti").unionByName(
            restored.withColumn("lapsed", lit(False)), allowMissingColumns=True
        )
        return [
            upsert(self.table, target_changes, withdrawn="lapsed"),
            upsert(self.origins, changes, withdrawn="lapsed"),
            insert_if_absent(
                self.displaced, external_rows.join(changes, key, "left_semi")
            ),
        ]


def build_replacement_write(
    table: Table, previous: DataFrame, current: DataFrame
) -> TableWrite:
    """Build a write that replaces a table's ``previous`` rows with ``current``, which may be empty."""
    return upsert(
        table, _union_lapsed_keys(current, previous, table.key), withdrawn="lapsed"
    )
