"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders et al., 2013).

Each corpus partition is a *sender*, and each fingerprint range is assigned to an *owner*.

1. Each sender sorts its distinct fingerprints and sends them to their owners, at about three bytes per fingerprint.
2. The owner responds to each message with a bitmap of the fingerprints it also received from another sender.
3. Documents that are flagged, or whose fingerprint is duplicated within their sender, are duplicate *candidates*.
   Only their texts are shuffled and compared byte by byte.

Documents are stored in a table bucketed by sender, so responses can be joined in without shuffling the documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    getbit,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    shiftright,
    struct,
    xxhash64,
)

from furlong.llm import golomb
from furlong.llm.frames import (
    ASCII_WHITE_SPACE,
    materialize,
    materialize_bucketed,
    cast_void_columns,
    get_shuffle_partitions,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from furlong.operators.balance import skew_join

# Maximum expected number of fingerprints per owner.
FINGERPRINTS_PER_PARTITION = 4_000_000

# A partition with more than 2**20 rows acts as several senders.
_POSITION_BITS = 20

# There is one message per sender/owner pair. Coalescing to this many partitions limits the header overhead.
_MAX_PARTITIONS = 16_384

_MESSAGE_SCHEMA = "sender long, owner long, payload binary"


def _normalise_text() -> Column:
    """Remove ASCII whitespace. Literal replacements operate on bytes and are several times faster than a regex."""
    text = text_or_empty()
    for character in ASCII_WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def _encode_fingerprint_messages(rows: pa.Table, range_size: int) -> pa.Table:
    fingerprints = np.unique(rows["fingerprint"].to_numpy())
    owners, start_indices = np.unique(fingerprints // range_size, return_index=True)
    payloads = [
        golomb.encode(shard)
        for shard in np.split(fingerprints % range_size, start_indices[1:])
    ]
    return pa.table(
        {
            "sender": pa.repeat(rows["sender"][0], len(payloads)),
            "owner": owners,
            "payload": payloads,
        }
    )


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    shards = [golomb.decode(payload) for payload in messages["payload"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(shards), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        sender_counts[inverse] > 1,
        np.cumsum([len(shard) for shard in shards[:-1]], dtype=np.int64),
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    return messages.drop_columns("payload").append_column("payload", bitmaps)


def _merge_response_bitmaps(
    rows: pa.Table, responses: pa.Table, range_size: int
) -> pa.Table:
    """Build one bitmap over the sender's rows. Re-sorting the fingerprints maps each response bit to its rows."""
    fingerprints, inverse, local_counts = np.unique(
        rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True
    )
    _, shard_sizes = np.unique(fingerprints // range_size, return_counts=True)
    bitmaps = zip(
        responses.sort_by("owner")["payload"].to_pylist(), shard_sizes, strict=True
    )
    has_remote_match = np.concatenate(
        [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size)
            for bitmap, size in bitmaps
        ]
    )
    candidate_mask = np.zeros(len(rows) + -len(rows) % 64, dtype=bool)
    candidate_mask[rows["position"].to_numpy()] = (has_remote_match + local_counts > 1)[
        inverse
    ]
    return pa.table(
        {
            "sender": rows["sender"][:1],
            "words": [np.packbits(candidate_mask, bitorder="little").view("<i8")],
        }
    )


def exchange_fingerprints(
    hashes: DataFrame, false_suspects: float, owner_fingerprints: int
) -> DataFrame:
    """Return a duplicate-candidate bitmap, as 64-bit ``words``, for each sender in ``hashes (sender, position, hash)``.

    Hashes are reduced to the smallest range that meets the target false positive rate, ``false_suspects``.
    """
    num_documents = hashes.count()
    num_owners = max(
        num_documents // owner_fingerprints + 1,
        get_shuffle_partitions(hashes.sparkSession),
    )
    range_size = min(int(num_documents / false_suspects), 1 << 62) // num_owners + 1
    by_sender = hashes.selectExpr(
        "sender", "position", f"pmod(hash, {range_size * num_owners}) AS fingerprint"
    ).groupBy("sender")
    messages = by_sender.applyInArrow(
        lambda rows: _encode_fingerprint_messages(rows, range_size), _MESSAGE_SCHEMA
    )
    responses = (
        messages.groupBy("owner")
        .applyInArrow(_flag_duplicate_fingerprints, _MESSAGE_SCHEMA)
        .groupBy("sender")
    )
    return by_sender.cogroup(responses).applyInArrow(
        lambda rows, sender_responses: _merge_response_bitmaps(
            rows, sender_responses, range_size
        ),
        "sender long, words array<long>",
    )


def _build_dedup_result(
    keep_id: Column, group_size: Column, kept: Column, normalised_text: Column
) -> Column:
    size = group_size.cast("long").alias("group_size")
    return struct(
        keep_id.alias("keep_id"),
        size,
        kept.alias("kept"),
        normalised_text.alias("normalised_text"),
    )


def _verify_duplicates(candidates: DataFrame, row: str) -> DataFrame:
    """Group candidates by normalised text. Partial aggregation and Spark's skew join handling mitigate hot keys."""
    text_col = unique_column_name(candidates, "text")
    group_col = unique_column_name(candidates, "group")
    candidates = candidates.withColumn(text_col, _normalise_text())
    sort_key = struct(
        -length(text_or_empty()), isnull("doc_id"), "doc_id", col(row).alias("row")
    )
    summary = struct(F.min(sort_key).alias("best"), count("*").alias("size"))
    grouped = skew_join(
        candidates, candidates.groupBy(text_col).agg(summary.alias(group_col)), text_col
    )
    canonical = col(f"{group_col}.best")
    result = _build_dedup_result(
        canonical["doc_id"],
        col(f"{group_col}.size"),
        canonical["row"] == col(row),
        col(text_col),
    )
    return with_struct_fields(grouped, result).drop(text_col, group_col)


def group_exact_duplicates(
    documents: DataFrame,
    false_suspects: float = 0.001,
    owner_fingerprints: int = FINGERPRINTS_PER_PARTITION,
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Adds ``keep_id``, ``group_size``, ``kept`` and ``normalised_text``. Each group keeps the row with the most code
    points in its original text, breaking ties by lowest ``doc_id`` (nulls last). Exactly one row is kept even if rows
    are identical. Null, empty and blank texts form one group. Other columns pass through.

    ``false_suspects`` (target false positive rate) and ``owner_fingerprints`` (maximum expected fingerprints per
    owner) only tune the shuffle and do not affect the result.
    """
    row_id_col, sender_col, hash_col = (
        unique_column_name(documents, stem) for stem in ("row", "sender", "hash")
    )
    with_row_ids = (
        cast_void_columns(documents)
        .coalesce(_MAX_PARTITIONS)
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    with_hashes = with_row_ids.withColumns(
        {
            sender_col: shiftright(row_id_col, _POSITION_BITS),
            hash_col: xxhash64(_normalise_text()),
        }
    )
    bucketed = materialize_bucketed(with_hashes, sender_col)
    position = (bucketed[row_id_col] % (1 << _POSITION_BITS)).cast("int")
    hashes = bucketed.select(
        col(sender_col).alias("sender"),
        position.alias("position"),
        col(hash_col).alias("hash"),
    )
    bitmaps = materialize(
        exchange_fingerprints(hashes, false_suspects, owner_fingerprints)
    ).hint("shuffle_hash")

    is_flagged = (
        getbit(get(bitmaps["words"], shiftright(position, 6)), position % 64) == 1
    )
    is_candidate = (bucketed[sender_col] == bitmaps["sender"]) & is_flagged
    verified = _verify_duplicates(
        materialize(bucketed.join(bitmaps, is_candidate, "left_semi")), row_id_col
    )
    singleton_result = _build_dedup_result(
        col("doc_id"), lit(1), lit(True), _normalise_text()
    )
    return (
        with_struct_fields(
            bucketed.join(bitmaps, is_candidate, "left_anti"), singleton_result
        )
        .union(verified)
        .drop(row_id_col, sender_col, hash_col)
    )
