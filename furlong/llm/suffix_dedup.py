"""Byte-level substring deduplication using distributed prefix doubling (Manber and Myers, 1993).

Each round sorts the suffixes by the pair of their own rank and the rank 1, 2, 4, ... phrases ahead, then
reranks them. A suffix is pruned once its rank is unique or its prefix exceeds the length threshold.

Only suffixes starting at *anchors* are sorted, about six per threshold length. Anchors are content-defined by the
bytes that follow each position, so identical strings have identical anchors (Kempa and Kociumaka, 2019). A *phrase*
extends from one anchor through the context bytes of the next. Each window of the threshold length contains a ranked
prefix, its *core*, starting at its first anchor. The ranks classify nearly every window: it is unique if its core is
unique, and repeated if it lies inside a long repeated prefix. The unresolved windows are at the edges of repeats or
in periodic text, which has no anchors. They are compared byte by byte with windows that have the same core.

One run of prefix doubling supports multiple thresholds: the shortest determines the anchors and cores, and the
longest determines when to stop.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from furlong.llm.batches import (
    flatten_bytes,
    concat_ranges,
    iter_text_chunks,
    rolling_minima,
)
from furlong.llm.frames import (
    materialize_with_row_ids,
    materialize,
    materialize_steps,
    text_bytes,
)
from furlong.llm.repeats import (
    BUCKET_WINDOWS,
    WindowUnit,
    assign_buckets,
    remove_spans,
    find_repeated_spans,
    build_runs,
)
from furlong.operators.balance import skew_join, materialize_distinct_keys

# A suffix is ranked by its bytes from ``start`` to ``end``. After ``core_level`` doublings, that prefix is the core of
# ``windows`` consecutive windows starting at ``first``. The last window can be extended by ``slack`` bytes.
_CORE_FIELDS = {"first": "int", "windows": "int", "slack": "int", "core_level": "byte"}
_PAIR_FIELDS = f"left long, right long, row long, start int, end int, {', '.join(map(' '.join, _CORE_FIELDS.items()))}"

# Small enough for a chunk's hashes to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10

_MIN_REPEAT_LENGTH = 16

# Two arbitrary odd numbers with well-mixed bits.
_GRAM_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _gram_size(length: int) -> int:
    return min(16, length // 2)


def _max_anchor_gap(length: int) -> int:
    """Return the maximum anchor gap in non-periodic text, chosen so that every window contains a whole phrase."""
    return (length - _gram_size(length) + 1) // 3


def _anchor_context_bytes(length: int) -> int:
    """Return the number of bytes that determine whether a position is an anchor."""
    return _max_anchor_gap(length) + _gram_size(length)


def _gram_hashes(data: bytes, gram_size: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram (8 to 16 bytes) at each position, read as two overlapping 64-bit integers."""
    num_grams = max(len(data) - gram_size + 1, 0)
    head, tail = (
        np.ndarray(num_grams, "<u8", data[offset:], strides=1)
        for offset in (0, gram_size - 8)
    )
    hashes = head * _GRAM_HASH_MULTIPLIERS[0]
    hashes += tail * _GRAM_HASH_MULTIPLIERS[1]
    return hashes.view("<u4")[1::2].copy()


class _Anchors:
    """Anchor positions in a chunk of texts, with the windows whose core starts at each anchor."""

    def __init__(self, chunk: pa.RecordBatch, lengths: Sequence[int]):
        self.rows = chunk["row"]
        self.shortest = min(lengths)
        self.longest = max(lengths)
        length = self.shortest
        max_gap = _max_anchor_gap(self.shortest)
        gram_size = _gram_size(self.shortest)
        self.data, self.bounds = flatten_bytes(chunk["text"])
        self.minima = rolling_minima(_gram_hashes(self.data, gram_size), max_gap)

        # A position is an anchor if the ``max_gap + 1`` hashes starting there have a unique minimum at either end.
        candidates = np.flatnonzero(self.minima[1:] != self.minima[:-1])
        doc_indices = np.searchsorted(self.bounds, candidates, "right") - 1
        doc_starts = self.bounds[doc_indices]
        doc_ends = self.bounds[doc_indices + 1]
        is_valid = (candidates + max_gap + gram_size <= doc_ends) & (
            doc_ends - doc_starts >= length
        )
        self.at = candidates[is_valid]
        self.owners = doc_indices[is_valid]
        doc_starts = doc_starts[is_valid]
        doc_ends = doc_ends[is_valid]

        # Anchors up to ``core_limits`` depend only on bytes shared by every window of this anchor.
        core_limits = np.minimum(
            self.at + length - 2 * max_gap - gram_size + 1, doc_ends - 1
        )
        phrase_counts = (
            np.searchsorted(self.at, core_limits, "right") - np.arange(len(self.at)) - 1
        )
        self.core_levels = np.frexp(phrase_counts)[1] - 1
        after_previous = np.concatenate([[0], self.at + 1])[:-1]
        self.firsts = np.maximum.reduce(
            [after_previous, self.at - max_gap + 1, doc_starts]
        )
        self.windows = np.maximum(
            np.minimum(self.at, doc_ends - length) - self.firsts + 1, 0
        ) * (phrase_counts > 0)

    def first_pairs(self) -> pa.RecordBatch:
        return pa.concat_batches([self._phrases(), *self._coreless_runs()])

    def _phrases(self) -> pa.RecordBatch:
        """Return one row per phrase, using the two halves of its 128-bit hash as the initial sort pair."""
        indices = np.flatnonzero(self.owners[1:] == self.owners[:-1])
        starts = self.at[indices]
        ends = self.at[indices + 1] + _anchor_context_bytes(self.shortest)
        phrases = map(self.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        pairs = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, phrases)), np.int64)
            .reshape(-1, 2)
            .T
        )
        offsets = (starts, ends, self.firsts[indices])
        return self._batch(
            pairs,
            self.owners[indices],
            offsets,
            self.windows[indices],
            self.core_levels[indices],
        )

    def _coreless_runs(self) -> list[pa.RecordBatch]:
        """Return runs of windows without a core, as empty phrases keyed by their minimum leading hash.

        A run may contain repeats within itself, so a copy with zero windows is added to stop it being pruned as unique.
        """
        has_windows = self.windows > 0
        doc_ends = self.bounds[1:]
        gap_ends = np.concatenate(
            [
                self.firsts[has_windows],
                np.maximum(doc_ends - self.shortest + 1, self.bounds[:-1]),
            ]
        )
        gap_starts = np.sort(
            np.concatenate(
                [[0], self.firsts[has_windows] + self.windows[has_windows], doc_ends]
            )
        )[:-1]
        positions = concat_ranges(gap_starts, np.sort(gap_ends) - gap_starts)
        if not len(positions):
            return []
        runs = build_runs(
            positions,
            self.minima[positions],
            self.bounds,
            pa.array(np.arange(len(doc_ends))),
        )
        keys, doc_indices, run_starts, window_counts = (
            column.to_numpy() for column in runs.columns
        )
        offsets = [run_starts + self.bounds[doc_indices]] * 3
        zeros = np.zeros_like(keys)
        return [
            self._batch((keys, zeros), doc_indices, offsets, counts, zeros)
            for counts in (window_counts, zeros)
        ]

    def _batch(
        self, pairs, doc_indices, offsets, window_counts, core_levels
    ) -> pa.RecordBatch:
        """Build a ``_PAIR_FIELDS`` batch. ``offsets`` holds chunk-relative starts, ends and first window positions."""
        start, end, first = (offset - self.bounds[doc_indices] for offset in offsets)
        slack = (
            np.minimum(
                np.diff(self.bounds)[doc_indices] - (first + window_counts - 1),
                self.longest,
            )
            - self.shortest
        )
        int_columns = (
            column.astype(np.int32)
            for column in (start, end, first, window_counts, slack)
        )
        columns = [
            *pairs,
            self.rows.take(doc_indices),
            *int_columns,
            core_levels.astype(np.int8),
        ]
        return pa.record_batch(
            columns, names=["left", "right", "row", "start", "end", *_CORE_FIELDS]
        )


def _rank_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rank the pairs in a sorted partition and drop unique ones, except at the two partition boundaries."""

    def get_pair(batch: pa.RecordBatch | None, index: int) -> tuple | None:
        return (
            None
            if batch is None
            else (batch["left"][index].as_py(), batch["right"][index].as_py())
        )

    rank = TaskContext.get().partitionId() << 36
    prev_pair = None
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        changes = (np.diff(batch["left"].to_numpy()) != 0) | (
            np.diff(batch["right"].to_numpy()) != 0
        )
        is_group_start = np.concatenate([[get_pair(batch, 0) != prev_pair], changes])
        is_unique = is_group_start & np.concatenate(
            [changes, [get_pair(batch, -1) != get_pair(next_batch, 0)]]
        )
        is_boundary = np.zeros(len(batch), dtype=bool)
        is_boundary[0] = prev_pair is None
        is_boundary[-1] |= next_batch is None
        ranks = rank + np.cumsum(is_group_start)
        rank, prev_pair = ranks[-1], get_pair(batch, -1)
        keep_mask = is_boundary | ~is_unique
        ranked = (
            batch.append_column("rank", pa.array(ranks))
            .append_column("alone", pa.array(is_unique))
            .filter(keep_mask)
        )
        # Only boundary rows still need their pair, to merge ranks across partitions.
        pair_columns = [
            pc.if_else(is_boundary[keep_mask], column, None)
            for column in ranked.columns[:2]
        ]
        yield pa.record_batch(
            [*pair_columns, *ranked.columns[2:]], names=ranked.column_names
        )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank suffixes by their pair and return those whose pair is not unique.

    The position is part of the range partitioning key, so a very frequent pair is spread over many partitions to
    avoid skew. Its ranks are then merged using the two boundary rows of each partition.
    """
    sorted_pairs = pairs.repartitionByRange(
        "left", "right", "row", "start"
    ).sortWithinPartitions("left", "right")
    ranked = materialize(
        sorted_pairs.mapInArrow(
            _rank_sorted_partition, f"{_PAIR_FIELDS}, rank long, alone boolean"
        )
    )
    ranks_by_pair = defaultdict(set)
    for left, right, rank in (
        ranked.filter("left IS NOT NULL").select("left", "right", "rank").collect()
    ):
        ranks_by_pair[left, right].add(rank)
    rank_mapping = {
        rank: min(ranks)
        for ranks in ranks_by_pair.values()
        if len(ranks) > 1
        for rank in ranks
    }
    mapping_table = pa.table(
        {
            "rank": pa.array(rank_mapping, pa.int64()),
            "united": pa.array(rank_mapping.values(), pa.int64()),
        }
    )
    joined = ranked.join(
        broadcast(pairs.sparkSession.createDataFrame(mapping_table)), "rank", "left"
    )
    repeated = joined.filter("NOT alone OR united IS NOT NULL").withColumn(
        "rank", coalesce("united", "rank")
    )
    return repeated.drop("left", "right", "alone", "united")


def _build_rank_pairs(
    ranked: DataFrame, offset: int, overlap: int, target_length: int
) -> DataFrame:
    """Pair the rank of each prefix shorter than ``target_length`` with the rank ``offset`` phrases ahead.

    A suffix with no rank at that offset is unique and is dropped.
    """
    doc_window = Window.partitionBy("row").orderBy("start")
    lead_columns = {
        f"next_{name}": lead(name, offset).over(doc_window)
        for name in ("rank", "start", "end")
    }
    paired = ranked.filter("end > start").withColumns(lead_columns)
    paired = paired.filter(
        f"next_start = end - {overlap} AND end - start < {target_length}"
    )
    return paired.selectExpr(
        "rank AS left",
        "next_rank AS right",
        "row",
        "start",
        "next_end AS end",
        *_CORE_FIELDS,
    )


def _run_prefix_doubling(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return long repeated prefixes (``start`` to ``end``) and the windows of each repeated core (non-null ``key``)."""

    def build_initial_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _Anchors(chunk, lengths).first_pairs()
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES)
        )

    # A prefix of this length contains every window that starts in its first phrase.
    target_length = max(lengths) + _max_anchor_gap(min(lengths))
    pairs = texts.mapInArrow(build_initial_pairs, _PAIR_FIELDS)
    level_results = []
    for level in count():
        ranked = _rerank(pairs)
        key = when(expr(f"core_level = {level} AND windows > 0"), col("rank"))
        level_results.append(
            ranked.withColumn("key", key).filter(
                f"key IS NOT NULL OR end - start >= {min(lengths)}"
            )
        )
        if ranked.filter(f"end - start < {target_length}").isEmpty():
            return reduce(DataFrame.union, level_results).drop("rank", "core_level")
        pairs = _build_rank_pairs(
            ranked, 1 << level, _anchor_context_bytes(min(lengths)), target_length
        )


def _max_preceding_end(end: Column, *tie_breakers: Column | str) -> Column:
    """Return the maximum ``end`` of the preceding spans in the same text, or 0 if there are none."""
    preceding_rows = (
        Window.partitionBy("row")
        .orderBy("start", *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.max(end).over(preceding_rows))


def _candidate_spans(found: DataFrame, length: int, shortest: int) -> DataFrame:
    """Convert the prefix doubling results in ``found`` to spans of at least ``length`` bytes.

    A span is ``open`` (unresolved) unless a repeated prefix covers it.
    """
    core_span = f"struct(first AS start, first + windows - 1 + least({shortest} + slack, {length}) AS end)"
    # Windows in one core's run have their first anchor at different offsets, so only coreless runs can self-match.
    spans = found.selectExpr(
        "row",
        "key",
        "start = end AS recurs",
        f"inline(array(if(key IS NULL, struct(start, end), {core_span})))",
    )
    is_open = col("end") > _max_preceding_end(
        when(isnull("key"), col("end")), "key", desc("end")
    )
    return (
        spans.filter(f"end - start >= {length}")
        .withColumn("open", is_open)
        .filter("open OR key IS NOT NULL")
    )


def _find_repeats(
    texts: DataFrame, found: DataFrame, shortest: int, length: int, bucket_windows: int
) -> DataFrame:
    """Return spans covering all repeated windows of ``length``. Windows not resolved by rank are compared bytewise."""
    spans = materialize(_candidate_spans(found, length, shortest))
    cores = spans.filter("key IS NOT NULL")
    unresolved = skew_join(cores, cores.filter("open").select("key").distinct(), "key")
    window_count_expr = f"end - start - {length} + 1 AS windows"
    runs = materialize(
        unresolved.selectExpr(
            "key", "row", "start AS first", window_count_expr, "recurs"
        )
    )
    verified_spans = find_repeated_spans(
        texts,
        materialize(assign_buckets(runs, bucket_windows)),
        length,
        WindowUnit.BYTES,
    )
    return (
        spans.filter("key IS NULL")
        .select("row", "start", "end")
        .unionByName(verified_spans)
    )


def _duplicate_text_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each exact duplicate of at least ``length`` bytes.

    All but one copy of each text are flagged as ``spare``.
    """
    hashed = texts.selectExpr(
        "row", "0 AS start", "length(text) AS end", "unhex(sha2(text, 256)) AS digest"
    )
    digests = materialize(hashed.filter(col("end") >= length))
    groups = digests.groupBy("digest").agg(
        F.min("row").alias("witness"), F.count("*").alias("copies")
    )
    duplicates = skew_join(digests, groups.filter("copies > 1"), "digest")
    return duplicates.selectExpr("row", "start", "end", "row != witness AS spare")


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 400,
    bucket_windows: int = BUCKET_WINDOWS,
    report_length: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, within or across documents.

    Adds ``kept_bytes`` (binary, since removal may split a character), ``n_bytes``, ``n_removed`` and ``removed``
    (the maximal spans of byte positions, end exclusive). Occurrences may overlap but never cross document
    boundaries. All occurrences are removed, so duplicate rows are emptied unless they are shorter than ``length``.
    Null text is treated as empty. No ID column is required, and other columns pass through.

    Passing a shorter ``report_length`` also adds ``n_repeated``, the number of bytes that threshold would remove.
    This reveals repeated passages that are too short to be removed.

    Phrases with the same 128-bit hash count as equal, as do texts with the same SHA-256; nothing else is approximate.
    """
    lengths = sorted({length, report_length or length})
    if lengths[0] < _MIN_REPEAT_LENGTH or lengths[-1] > length:
        raise ValueError(
            f"Lengths must be at least {_MIN_REPEAT_LENGTH} bytes, and the one reported must not be the longer"
        )
    spark = documents.sparkSession
    documents, row_id_col = materialize_with_row_ids(documents)
    texts = documents.select(col(row_id_col).alias("row"), text_bytes().alias("text"))
    # Exact duplicates are emptied anyway, and one copy is enough to find the substrings they share with other texts.
    duplicates = materialize_steps(spark, partial(_duplicate_text_spans, texts, length))
    texts = texts.join(
        materialize_distinct_keys(duplicates.filter("spare"), ["row"]),
        "row",
        "left_anti",
    )
    found = materialize_steps(spark, partial(_run_prefix_doubling, texts, lengths))
    find_repeats = partial(
        _find_repeats, texts, found, lengths[0], bucket_windows=bucket_windows
    )
    spans_by_length = {
        threshold: materialize_steps(spark, partial(find_repeats, threshold)).union(
            duplicates.drop("spare")
        )
        for threshold in lengths
    }
    if report_length:
        new_bytes = greatest(
            col("end") - greatest("start", _max_preceding_end(col("end"))), lit(0)
        )
        byte_counts = (
            spans_by_length[report_length]
            .select("row", new_bytes.alias("fresh"))
            .groupBy("row")
            .sum("fresh")
        )
        documents = documents.drop("n_repeated").join(
            byte_counts.toDF(row_id_col, "n_repeated"), row_id_col, "left"
        )
        documents = documents.withColumn("n_repeated", zeroifnull("n_repeated"))
    return remove_spans(
        documents, row_id_col, spans_by_length[length], WindowUnit.BYTES
    )
