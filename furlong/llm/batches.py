"""Vectorised text processing in Python workers, using size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` sum to at most ``limit``, excluding each slice's last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each text or numeric list."""
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    return pc.binary_length(values).to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk_slice in cuts(byte_lengths(batch["text"]), limit):
            yield batch[chunk_slice]


def map_chunks(
    func: Callable[..., Iterable],
    schema_ddl: str,
    *inputs: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as a struct-valued Arrow UDF, in chunks of about ``limit`` bytes of the first input.

    ``func`` takes one Arrow array per input and returns one sequence of values per field in ``schema_ddl``.
    """
    schema = DataType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk_slice in cuts(byte_lengths(columns[0]), limit):
                results = zip(
                    func(*(column[chunk_slice] for column in columns)),
                    arrow_fields,
                    strict=True,
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in a later filter.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    return udf(
        struct(*(column.alias(f"input_{index}") for index, column in enumerate(inputs)))
    )


def map_rows(func: Callable[..., tuple], schema_ddl: str, *inputs: Column) -> Column:
    """Like ``map_chunks``, but call ``func`` once per row with Python values."""

    def apply_to_rows(*columns: pa.Array) -> Iterable:
        return zip(*map(func, *(column.to_pylist() for column in columns)), strict=True)

    return map_chunks(apply_to_rows, schema_ddl, *inputs)


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings or bytes. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty segments sum to 0."""
    segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(segment_ids, values, minlength=len(offsets) - 1)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the values into one byte string and return it with their offsets."""
    single_list = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return pc.binary_join(single_list, b"")[0].as_py(), lengths_to_offsets(
        byte_lengths(values)
    )


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat binary array of words and return it with each text's offsets.

    Words are split on ASCII whitespace, and ``lower`` only affects A to Z.
    """
    unvalidated_texts = texts.cast(pa.binary()).view(pa.string())
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(unvalidated_texts) if lower else unvalidated_texts
    )
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = byte_lengths(words) > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def join_with_spaces(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the words with a space after each. Return the bytes and word offsets, spaces included."""
    return flatten_bytes(pc.binary_join_element_wise(words, b"", b" "))


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start of every sliding window of ``window_size`` items that fits within one segment."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``window_size`` symbols."""
    hashes = symbols.astype(np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        mixed = hashes[:-step] * np.uint64(_HASH_MULTIPLIER)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        mixed *= np.uint64(_HASH_MULTIPLIER + 2 * current_size)
        hashes, current_size = mixed, current_size + step
    return hashes


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each full sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
