"""Exact counting of fixed-width sliding windows across a corpus.

The caller assigns each window a key that identical windows share. Consecutive windows with the same key form a *run*,
which is shuffled to the key's bucket as a single string, so overlapping windows are not shuffled individually.
"""

import hashlib
from collections.abc import Iterable, Iterator
from enum import Enum, auto
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from furlong.llm.batches import (
    CHUNK_BYTES,
    as_objects,
    lengths_to_offsets,
    map_chunks,
    flatten_bytes,
    join_with_spaces,
    split_words,
    iter_text_chunks,
    window_starts,
)
from furlong.llm.frames import (
    materialize,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from furlong.operators.balance import skew_join

# ``recurs`` is false when the windows within a run are known to be distinct.
RUN_FIELDS = "key long, row long, first int, windows int, recurs boolean"

# A hot key with more windows than this is salted across several buckets.
BUCKET_WINDOWS = 20_000

# Even a short run shuffles a whole string, so each run counts as at least this many windows.
_MIN_RUN_WEIGHT = 50

_MAX_RUN_LENGTH = 1024
_COMPARISON_BATCH_SIZE = 512
_HASH_BASE = 0xD1342543DE82EF95


class WindowUnit(Enum):
    """The unit in which windows are measured."""

    WORDS = auto()
    BYTES = auto()


def build_runs(
    positions: np.ndarray, keys: np.ndarray, offsets: np.ndarray, row_ids: pa.Array
) -> pa.RecordBatch:
    """Build runs from the ascending ``positions`` of windows in concatenated texts delimited by ``offsets``."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    local_positions = positions - offsets[text_indices]
    is_run_start = local_positions % _MAX_RUN_LENGTH == 0
    is_run_start[:1] = True
    is_run_start[1:] |= (np.diff(positions) != 1) | (keys[1:] != keys[:-1])
    run_starts = np.flatnonzero(is_run_start)
    return pa.record_batch(
        {
            "key": keys[run_starts].astype(np.int64),
            "row": row_ids.take(text_indices[run_starts]),
            "first": local_positions[run_starts].astype(np.int32),
            "windows": np.diff(run_starts, append=len(positions)).astype(np.int32),
        }
    )


def find_representative_windows(
    windows: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """For each of ``windows[starts]``, return the index of the representative of its group of identical windows.

    Sorting by hash groups identical windows. Each is then compared in full with the first window of its group,
    and mismatches are regrouped, so a hash collision cannot change the result.
    """
    representatives = np.empty(len(starts), dtype=np.int64)
    pending = np.argsort(hashes)
    while len(pending):
        sorted_hashes = hashes[pending]
        is_resolved = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        candidates = pending[is_resolved][np.cumsum(is_resolved) - 1]
        to_compare = np.flatnonzero(~is_resolved)
        for batch in np.split(
            to_compare,
            range(_COMPARISON_BATCH_SIZE, len(to_compare), _COMPARISON_BATCH_SIZE),
        ):
            is_resolved[batch] = (
                windows[starts[pending[batch]]] == windows[starts[candidates[batch]]]
            ).all(axis=1)
        representatives[pending[is_resolved]] = candidates[is_resolved]
        pending = pending[~is_resolved]
    return representatives


def _pack_runs(chunk: pa.RecordBatch, width: int, unit: WindowUnit) -> pa.RecordBatch:
    """Extract each run from its text as a single byte string."""
    if unit is WindowUnit.WORDS:
        words, text_offsets = split_words(chunk["text"])
        data, byte_offsets = join_with_spaces(words)
    else:
        data, text_offsets = flatten_bytes(chunk["text"])
    text_indices = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
    bucket, shared, first, n_windows = chunk["runs"].flatten().flatten()
    starts = text_offsets[text_indices] + first.to_numpy()
    ends = starts + n_windows.to_numpy() + width - 1
    if unit is WindowUnit.WORDS:
        starts, ends = byte_offsets[starts], byte_offsets[ends]
    packed = pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    row_ids = chunk["row"].take(text_indices)
    return pa.record_batch(
        {
            "bucket": bucket,
            "shared": shared,
            "row": row_ids,
            "first": first,
            "text": packed,
        }
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket so that no bucket is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_text_chunks(batches, CHUNK_BYTES // 8):
        buckets = chunk["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*buffer, chunk[:last_bucket_start]])
            buffer = []
        elif buffer and buffer[-1]["bucket"][-1] != chunk["bucket"][0]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(chunk[last_bucket_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _rolling_hashes(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash, modulo 2**64, of the window at each start. Cost is independent of width."""
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, dtype=np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(powers * symbols, out=prefix_sums[1:])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * powers[::-1][starts]


def _count_repeats(
    runs: pa.RecordBatch, width: int, unit: WindowUnit
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within these runs, and a digest of each distinct window of a salted key.

    Duplicate runs are reported as repeated in full, and only one copy is expanded into windows.
    """
    encoded = runs["text"].dictionary_encode()
    if unit is WindowUnit.WORDS:
        words, offsets = split_words(encoded.dictionary)
        symbols = words.dictionary_encode().indices.to_numpy().view(np.uint32)
    else:
        data, offsets = flatten_bytes(encoded.dictionary)
        symbols = np.frombuffer(data, np.uint8)
    run_starts = runs["first"].to_numpy()
    run_codes = encoded.indices.to_numpy()
    lengths = np.diff(offsets)

    def build_spans(
        indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        digests: list | None = None,
    ) -> pa.RecordBatch:
        columns = [
            runs["row"].take(indices),
            *(
                (run_starts[indices] + bounds).astype(np.int32)
                for bounds in (starts, ends)
            ),
        ]
        columns.append(
            pa.array(digests) if digests else pa.nulls(len(indices), pa.binary())
        )
        return pa.record_batch(columns, names=["row", "start", "end", "digest"])

    _, first_run_by_code, run_counts = np.unique(
        run_codes, return_index=True, return_counts=True
    )
    duplicate_runs = np.flatnonzero(run_counts[run_codes] > 1)
    yield build_spans(
        duplicate_runs,
        np.zeros_like(duplicate_runs),
        lengths[run_codes[duplicate_runs]],
    )

    starts = window_starts(offsets, width)
    window_run_codes = np.repeat(np.arange(len(lengths)), lengths - width + 1)
    local_starts = starts - offsets[window_run_codes]
    representatives = find_representative_windows(
        sliding_window_view(symbols, width),
        starts,
        _rolling_hashes(symbols, starts, width),
    )
    is_repeated = (np.bincount(representatives)[representatives] > 1) & (
        run_counts == 1
    )[window_run_codes]
    continues_span = is_repeated[1:] & is_repeated[:-1] & (local_starts[1:] > 0)
    first_windows = np.flatnonzero(
        is_repeated & ~np.concatenate([[False], continues_span])
    )
    last_windows = np.flatnonzero(
        is_repeated & ~np.concatenate([continues_span, [False]])
    )
    yield build_spans(
        first_run_by_code[window_run_codes[first_windows]],
        local_starts[first_windows],
        local_starts[last_windows] + width,
    )

    salted_windows = np.unique(
        representatives[
            runs["shared"].to_numpy(zero_copy_only=False)[first_run_by_code][
                window_run_codes
            ]
        ]
    )
    if len(salted_windows):
        bounds = np.stack(
            [starts[salted_windows], starts[salted_windows] + width], axis=1
        )
        if unit is WindowUnit.WORDS:
            data, byte_offsets = join_with_spaces(words)
            bounds = byte_offsets[bounds]
        digests = [
            hashlib.sha256(data[start:end]).digest() for start, end in bounds.tolist()
        ]
        yield build_spans(
            first_run_by_code[window_run_codes[salted_windows]],
            local_starts[salted_windows],
            local_starts[salted_windows] + width,
            digests,
        )


def assign_buckets(runs: DataFrame, bucket_windows: int) -> DataFrame:
    """Assign a bucket to each run that needs counting, and collect these ``runs`` per ``row``.

    A key's only run is skipped unless it may contain repeats itself. A key with more than ``bucket_windows``
    windows is salted across as many buckets as needed and flagged as ``shared``.
    """
    load = F.sum(greatest("windows", lit(_MIN_RUN_WEIGHT))).alias("load")
    key_stats = runs.groupBy("key").agg(
        load, expr("count(*) > 1 OR any(recurs) AS open")
    )
    key_loads = key_stats.filter("open").drop("open")
    n_buckets = ceil(col("load") / bucket_windows)
    bucket = xxhash64("key", pmod(xxhash64("row", "first"), n_buckets))
    run = struct(
        bucket.alias("bucket"), (n_buckets > 1).alias("shared"), "first", "windows"
    )
    return (
        skew_join(runs, key_loads, "key")
        .repartition("row")
        .groupBy("row")
        .agg(collect_list(run).alias("runs"))
    )


def find_repeated_spans(
    texts: DataFrame, bucketed_runs: DataFrame, width: int, unit: WindowUnit
) -> DataFrame:
    """Return the spans ``(row, start, end)`` of ``texts (row, text)`` covered by repeated windows of ``bucketed_runs``.

    Each bucket of a salted key emits one SHA-256 digest per distinct window, and a second aggregation counts these.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_runs(chunk, width, unit) for chunk in iter_text_chunks(batches))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _rebatch_by_bucket(batches):
            yield from _count_repeats(runs, width, unit)

    bucket_spans = materialize(
        texts.join(bucketed_runs, "row")
        .mapInArrow(
            pack_partition,
            "bucket long, shared boolean, row long, first int, text binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(count_partition, "row long, start int, end int, digest binary")
    )
    candidates = bucket_spans.filter("digest IS NOT NULL")
    duplicate_digests = (
        candidates.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return (
        bucket_spans.filter("digest IS NULL")
        .unionByName(skew_join(candidates, duplicate_digests, "digest"))
        .drop("digest")
    )


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each list, returning their starts, ends and per-list offsets."""
    # Pack the list index into the high 32 bits of each position, so that all lists are merged in one pass.
    list_prefixes = np.repeat(
        np.arange(len(spans)) << 32, spans.value_lengths().fill_null(0)
    )
    starts, ends = np.sort(
        spans.flatten().flatten().to_numpy().reshape(-1, 2).T + list_prefixes
    )
    has_gap = np.ones(len(starts) + 1, dtype=bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    return (
        starts.astype(np.int32),
        ends.astype(np.int32),
        np.searchsorted(starts >> 32, np.arange(len(spans) + 1)),
    )


def _cut(texts: pa.Array, spans: pa.ListArray, unit: WindowUnit) -> tuple:
    starts, ends, offsets = _merge_spans(spans)
    cleaned_texts, original_lengths = [], []
    for text, span_slice in zip(
        as_objects(texts), map(slice, offsets[:-1], offsets[1:]), strict=True
    ):
        units = text.split() if unit is WindowUnit.WORDS else text
        parts = map(
            units.__getitem__,
            map(
                slice,
                [0, *ends[span_slice].tolist()],
                [*starts[span_slice].tolist(), None],
            ),
        )
        cleaned_texts.append(
            b" ".join(chain(*parts)).decode(errors="replace")
            if unit is WindowUnit.WORDS
            else b"".join(parts)
        )
        original_lengths.append(len(units))
    removed_spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return (
        cleaned_texts,
        original_lengths,
        np.diff(lengths_to_offsets(ends - starts)[offsets]),
        removed_spans,
    )


def remove_spans(
    documents: DataFrame, row_id_col: str, spans: DataFrame, unit: WindowUnit
) -> DataFrame:
    """Add each document's text with ``spans`` removed, its counts and the merged spans, and drop ``row_id_col``."""
    spans_col = unique_column_name(documents, "spans")
    spans_by_row = (
        spans.repartition("row").groupBy("row").agg(collect_list(array("start", "end")))
    )
    joined = documents.join(
        spans_by_row.toDF(row_id_col, spans_col), row_id_col, "left"
    )
    text_fields = (
        "kept_text string, n_words long"
        if unit is WindowUnit.WORDS
        else "kept_bytes binary, n_bytes long"
    )
    schema = f"{text_fields}, n_removed long, removed array<struct<start int, end int>>"
    return with_struct_fields(
        joined,
        map_chunks(partial(_cut, unit=unit), schema, text_bytes(), col(spans_col)),
    ).drop(row_id_col, spans_col)
