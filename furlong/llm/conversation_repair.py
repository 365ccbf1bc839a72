"""Detect faults in chat conversations and find the minimum-cost edits that make their roles alternate.

A repaired conversation is either empty or an optional system turn followed by user/assistant turn pairs.

Conversations are split into bounded *segments* rather than collected in full. Each segment is traced independently
using the block tables in ``repair_tables``. It needs only one cost vector and one state from the other segments,
which are computed by merging segment tables up a tree and then propagating boundary values back down.
"""

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256
from io import StringIO
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from furlong.llm import repair_tables
from furlong.llm.batches import map_rows
from furlong.llm.frames import (
    ASCII_WHITE_SPACE,
    materialize_with_row_ids,
    materialize,
    materialize_steps,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from furlong.llm.repair_tables import (
    DOOMED,
    END,
    ROLE_INITIALS,
    START,
    TRUNCATED,
    BlockTables,
    unpack_tables,
)
from furlong.operators.balance import skew_join
from furlong.operators.ordered import OrderedGroups

# Maximum rows per segment. Also used as the fan-in of the merge tree.
SEGMENT_ROWS = 4096

FAULTS = ("blank", "duplicate", "truncated")

# Allowed pairs of consecutive roles, identified by their initials.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SENTENCE_TERMINATORS = (".", "!", "?")

_REPORTS_PER_BATCH = 1024


def _role_or_empty() -> Column:
    return coalesce(col("role").cast("string"), lit(""))


def _sort_turns(turns: DataFrame) -> tuple[DataFrame, str]:
    """Sort turns and assign row IDs. The range key includes the source partition to spread duplicates across tasks."""
    sort_keys = ["conv_id", "turn", _role_or_empty(), text_or_empty()]
    source_partition_col = unique_column_name(turns, "origin")
    partitioned = turns.withColumn(
        source_partition_col, spark_partition_id()
    ).repartitionByRange(*sort_keys, source_partition_col)
    return materialize_with_row_ids(
        partitioned.drop(source_partition_col).sortWithinPartitions(*sort_keys)
    )


def _diagnose_turns(turns: DataFrame, row_id_col: str) -> DataFrame:
    """Return each sorted row's ``position``, ``fault``, and ``illegal`` and ``is_last`` flags, without its text."""
    features = turns.select(
        "conv_id",
        col(row_id_col).alias("row"),
        _role_or_empty().alias("role"),
        right(rtrim(text_or_empty(), lit(ASCII_WHITE_SPACE)), lit(1)).alias("ending"),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
    )
    features = materialize(features)
    dedup_keys = ["conv_id", "role", "digest"]
    occurrences = features.groupBy(*dedup_keys).agg(
        F.min("row").alias("first_row"), F.count("*").alias("copies")
    )
    fault = (
        when(col("ending") == "", "blank")
        .when(col("row") > col("first_row"), "duplicate")
        .when(~col("ending").isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    with_faults = skew_join(
        features, occurrences.where("copies > 1"), dedup_keys, "left"
    ).select(
        "conv_id", "row", substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )
    ordered = OrderedGroups.by(
        materialize(with_faults), ["conv_id"], ["row"]
    ).with_neighbours("initial")
    role_symbol = array_position(array(*map(lit, ROLE_INITIALS[1:])), col("initial"))
    symbol = when(isnull("fault"), role_symbol).when(
        col("fault") == "truncated", role_symbol + TRUNCATED
    )
    is_legal = concat("previous.initial", "initial").isin(*_VALID_ROLE_TRANSITIONS)
    return (
        ordered.with_running_total("through", lit(1))
        .rows()
        .select(
            "conv_id",
            "row",
            (col("through") - 1).alias("position"),
            "fault",
            is_legal.eqNullSafe(False).alias("illegal"),
            isnull("following").alias("is_last"),
            symbol.otherwise(DOOMED).cast("byte").alias("symbol"),
        )
    )


def _build_segment_table(blocks: BlockTables, symbols: list[int]) -> tuple[bytes]:
    return (blocks.table(symbols).tobytes(),)


def _merge_child_tables(tables: bytes, count: int) -> tuple[bytes]:
    return (reduce(repair_tables.combined, unpack_tables(tables, count)).tobytes(),)


def _compute_child_boundaries(
    tables: bytes, nodes: list[int], vector: int, state: int
) -> tuple[list]:
    boundaries = repair_tables.iter_segment_boundaries(
        unpack_tables(tables, len(nodes)), vector, state
    )
    return (
        [(node, *boundary) for node, boundary in zip(nodes, boundaries, strict=True)],
    )


def _compute_boundaries(nodes: DataFrame, last_node: int, fan_in: int) -> DataFrame:
    """Return the suffix cost ``vector`` and entry ``state`` for each row of ``nodes (conv_id, node, table)``."""
    sibling_groups = nodes.groupBy(
        "conv_id", expr(f"node div {fan_in}").alias("parent")
    ).agg(sort_array(collect_list(struct("node", "table"))).alias("children"))
    concat_tables_sql = "unhex(array_join(transform(children, child -> hex(child.table)), '')) AS tables"
    parents = materialize(
        sibling_groups.selectExpr(
            "conv_id", "parent", "children.node AS nodes", concat_tables_sql
        )
    )
    if last_node < fan_in:
        parents = parents.withColumns({"vector": lit(END), "state": lit(START)})
    else:
        table = map_rows(
            _merge_child_tables, "table binary", col("tables"), size("nodes")
        )["table"]
        parent_level = parents.select(
            "conv_id", col("parent").alias("node"), table.alias("table")
        )
        parent_boundaries = _compute_boundaries(
            parent_level, last_node // fan_in, fan_in
        ).withColumnRenamed("node", "parent")
        parents = skew_join(parents, parent_boundaries, ["conv_id", "parent"])
    schema = "children array<struct<node long, vector int, state int>>"
    children = map_rows(
        _compute_child_boundaries,
        schema,
        *map(col, ("tables", "nodes", "vector", "state")),
    )
    return parents.select("conv_id", children.alias("found")).select(
        "conv_id", inline("found.children")
    )


def _trace_segment_edits(
    blocks: BlockTables, symbols: list[int], vector: int, state: int, is_last: bool
) -> tuple[list]:
    moves = blocks.trace(symbols, vector, state)
    if is_last:
        moves[-1] = moves[-1].completed()
    return ([(move.cost, move.edits, move.initials) for move in moves],)


def _with_edits(diagnosed: DataFrame, segment_rows: int) -> DataFrame:
    """Compute the ``edits``, their ``cost`` and the resulting role ``initials`` for each ``_diagnose_turns`` row."""
    segments = diagnosed.groupBy(
        "conv_id", expr(f"position div {segment_rows}").alias("node")
    ).agg(
        sort_array(
            collect_list(struct("row", "position", "fault", "illegal", "symbol"))
        ).alias("rows"),
        bool_or("is_last").alias("is_last"),
    )
    blocks, boundary_cols = BlockTables(), {"vector": lit(END), "state": lit(START)}
    if last_node := (diagnosed.agg(F.max("position")).first()[0] or 0) // segment_rows:
        segments = materialize(segments)
        table = map_rows(
            partial(_build_segment_table, blocks), "table binary", col("rows.symbol")
        )["table"]
        leaf_nodes = segments.where("node > 0 OR NOT is_last").select(
            "conv_id", "node", table.alias("table")
        )
        segments = skew_join(
            segments,
            _compute_boundaries(leaf_nodes, last_node, segment_rows),
            ["conv_id", "node"],
            "left",
        )
        boundary_cols = {
            name: coalesce(name, default) for name, default in boundary_cols.items()
        }
    schema = "moves array<struct<cost long, edits string, initials string>>"
    traced = map_rows(
        partial(_trace_segment_edits, blocks),
        schema,
        col("rows.symbol"),
        *boundary_cols.values(),
        col("is_last"),
    )
    row_moves = segments.select("rows", traced["moves"].alias("moves")).select(
        inline(arrays_zip("rows", "moves"))
    )
    return row_moves.select("rows.*", "moves.*").drop("symbol")


def _build_repaired_turns(plan: Column) -> Column:
    """Build the replacement turns for a row, one per edit other than a deletion."""

    def build_turn(edit: Column, index: Column) -> Column:
        new_role = when(
            substr(plan["initials"], index + 1, lit(1)) == "u", "user"
        ).otherwise("assistant")
        role = when(edit == "K", _role_or_empty()).otherwise(new_role)
        return struct(
            role.alias("role"),
            when(edit == "I", "").otherwise(text_or_empty()).alias("text"),
        )

    return transform(regexp_extract_all(plan["edits"], lit("[^D]"), 0), build_turn)


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Diagnose and repair ``turns (conv_id, turn, role, text)``, preserving every row and adding these columns:

    * ``position``: zero-based index in the conversation, ordered by ``turn`` (nulls first), then role and text.
    * ``fault``: the first that applies of ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as
      an earlier row) and ``truncated`` (does not end in ``.``, ``!`` or ``?``), or null if none does.
    * ``illegal``: whether the role transition from the previous row is invalid. Roles are compared by initial.
    * ``edits``: ``K`` (keep, cost 0), ``R`` (change role, 2) or ``D`` (delete, 3; required if blank or duplicate),
      preceded by an ``I`` (2) for each inserted empty turn. The last row also lists any trailing inserts.
    * ``cost``: the cost of those edits, plus 1 if a truncated row is retained.
    * ``repaired``: the ``role`` and ``text`` of the turns that replace the row.

    Each conversation gets the minimum-cost edit string, with ties broken lexicographically. Null roles and texts are
    treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are compared by SHA-256.
    Other columns pass through. ``segment_rows`` bounds per-task memory use and does not affect the result.
    """
    if segment_rows < 2:
        raise ValueError("A segment must hold at least two rows")
    turns, row_id_col = _sort_turns(turns)
    plan_col = unique_column_name(turns, "plan")
    edit_plans = materialize_steps(
        turns.sparkSession,
        lambda: _with_edits(
            materialize(_diagnose_turns(turns, row_id_col)), segment_rows
        ),
    )
    with_plans = turns.join(
        edit_plans.select(col("row").alias(row_id_col), struct("*").alias(plan_col)),
        row_id_col,
    )
    diagnostic_cols = [
        col(plan_col)[field].alias(field)
        for field in ("position", "fault", "illegal", "edits", "cost")
    ]
    return with_struct_fields(
        with_plans,
        struct(
            *diagnostic_cols, _build_repaired_turns(col(plan_col)).alias("repaired")
        ),
    ).drop(row_id_col, plan_col)


def _hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Hash each conversation's sorted rows incrementally, buffering only their edits."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        audit = StringIO()
        digest = sha256()
        separator = b""
        for _, edits, lines in conv_rows:
            audit.write(edits)
            if lines:
                digest.update(separator + lines)
                separator = b"\n"
        yield conv_id, audit.getvalue(), digest.hexdigest()


def _audit_conversations(repaired: DataFrame) -> DataFrame:
    schema = repaired.selectExpr(
        "conv_id", "'' AS audit", "'' AS repaired_sha256"
    ).schema
    arrow_type = pa.struct(to_arrow_schema(schema))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for reports in batched(_hash_transcripts(batches), _REPORTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(reports, arrow_type))

    lines_sql = "binary(array_join(transform(repaired, turn -> turn.role || ':' || turn.text), '\\n')) AS lines"
    partitioned = repaired.selectExpr(
        "conv_id", "position", "edits", lines_sql
    ).repartition("conv_id")
    return (
        partitioned.sortWithinPartitions("conv_id", "position")
        .drop("position")
        .mapInArrow(audit_partition, schema)
    )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one summary row per ``conv_id`` in the output of ``repair_conversations`` or in ``expected``.

    Each row counts the ``gaps`` in turn numbers (null on long overflow), the rows with each fault and the
    ``illegal`` rows. It also has the total ``cost``, the concatenated edits as ``audit``, and the digest of the
    repaired turns as ``role:text`` lines. A conversation with no rows gets zeros, no edits and the digest of the
    empty string.

    SHA-256 is sequential, so this step streams all rows of a conversation through a single task.
    """
    gaps = expr("cast(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn)")
    counts = repaired.groupBy("conv_id").agg(
        zeroifnull(gaps).try_cast("long").alias("gaps"),
        *[count_if(col("fault") == fault).alias(fault) for fault in FAULTS],
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    report = skew_join(counts, _audit_conversations(repaired), "conv_id")
    if expected is None:
        return report
    missing = skew_join(
        expected.select("conv_id").distinct(),
        counts.select("conv_id"),
        "conv_id",
        "left_anti",
    )
    zeros = [lit(0).cast("long")] * (len(counts.columns) - 1)
    return report.union(
        missing.select("conv_id", *zeros, lit(""), lit(sha256().hexdigest()))
    )
