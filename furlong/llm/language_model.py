"""Score documents with a log-bilinear language model trained on the corpus itself.

Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-sequence (EOS) token is appended. Spark
computes exact counts of all training tokens. The most frequent tokens get dedicated ids; the rest are hashed to
shared ids (hash buckets), each with its own vectors. A bucket's probability is split among its words in proportion
to their smoothed counts, adding a third level below class and id. The model is therefore a normalised distribution
over the full vocabulary plus one out-of-vocabulary (OOV) word, whose mass is spread evenly across the buckets and
which is scored using the bucket it hashes to.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    length,
    lit,
    log10,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from furlong.llm.batches import (
    CHUNK_BYTES,
    as_objects,
    lengths_to_offsets,
    map_chunks,
    flatten_bytes,
    segment_sums,
    split_words,
    iter_text_chunks,
)
from furlong.llm.frames import (
    materialize_with_row_ids,
    materialize,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from furlong.llm.log_bilinear import EMBEDDING_DIM, LogBilinear
from furlong.sources.scratch import observe_metrics, scratch_scope

# Words are never empty, so the empty string is safe to use as the EOS token.
_EOS_TOKEN = b""
_END_ID, _FIRST_WORD_ID = 0, 1

# Additive smoothing constant, applied to every count.
_SMOOTHING = 0.5

# Factor by which the number of shards grows from one training round to the next.
_ROUND_GROWTH_FACTOR = 8


def _token_id_dtype(num_ids: int) -> np.dtype:
    return np.dtype("<u2" if num_ids <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` in descending order of count. The first ``own`` have dedicated ids.

    ``shared`` holds the smoothed counts of the hash buckets, whose ids follow the dedicated ones. ``texts``,
    ``tokens`` and ``distinct`` are totals over the training data.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    shared: np.ndarray
    texts: int
    tokens: int
    distinct: int

    def mass(self) -> float:
        """Return the sum of all smoothed counts, including that of the OOV word."""
        return self.tokens + _SMOOTHING * (self.distinct + 1)

    def unigram(self) -> np.ndarray:
        smoothed = np.concatenate(
            [
                [self.texts + _SMOOTHING],
                self.counts[: self.own] + _SMOOTHING,
                self.shared,
            ]
        )
        return smoothed / smoothed.sum()

    def ids(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Map ``words`` to token ids, given their frequency ``ranks`` (-1 for words not in the lexicon)."""
        is_shared = (ranks < 0) | (ranks >= self.own)
        ids = ranks + _FIRST_WORD_ID
        rare_words = words.filter(is_shared).dictionary_encode()
        buckets = np.fromiter(
            map(zlib.crc32, as_objects(rare_words.dictionary)), np.int64
        ) % len(self.shared)
        ids[is_shared] = (
            _FIRST_WORD_ID + self.own + buckets[rare_words.indices.to_numpy()]
        )
        return ids.astype(_token_id_dtype(_FIRST_WORD_ID + self.own + len(self.shared)))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        words, _ = split_words(chunk["text"], lower=True)
        token_counts = pc.value_counts(
            pa.concat_arrays([words, pa.repeat(_EOS_TOKEN, len(chunk))])
        )
        yield pa.record_batch(token_counts.flatten(), names=["token", "count"])


def _most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent words, using a histogram to find the count threshold."""
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(desc("count"))
        .take(max_words)
    )
    running_totals = accumulate(row["words"] for row in histogram)
    thresholds = [
        row["count"]
        for row, total in zip(histogram, running_totals, strict=True)
        if total <= max_words
    ]
    top_words = (
        word_counts.filter(col("count") >= thresholds[-1])
        if thresholds
        else word_counts.limit(0)
    )
    return top_words.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )


def count_tokens(
    train_df: DataFrame, own_ids: int, shared_ids: int, lookup_size: int
) -> tuple[DataFrame, Lexicon]:
    """Return a DataFrame of every token with its ``count``, and the frequent-word lexicon sent to executors."""
    partial_counts = train_df.select(text_bytes().alias("text")).mapInArrow(
        _count_tokens, "token binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_eos = col("token") == lit(_EOS_TOKEN)
    totals = counts.agg(
        F.sum(when(is_eos, col("count"))), F.sum("count"), F.count("*")
    ).first()
    top_words = _most_frequent_words(counts.filter(~is_eos), lookup_size)
    words = top_words["token"].combine_chunks().cast(pa.binary())
    frequencies = top_words["count"].to_numpy()

    num_dedicated = min(len(top_words), own_ids - _FIRST_WORD_ID)
    bucket_counts = np.zeros(shared_ids)
    buckets_df = (
        counts.filter(~is_eos)
        .groupBy(crc32("token") % shared_ids)
        .agg(F.sum(col("count") + _SMOOTHING))
    )
    np.add.at(
        bucket_counts, *(column.to_numpy() for column in buckets_df.toArrow().columns)
    )
    for word, frequency in zip(as_objects(words[:num_dedicated]), frequencies):
        bucket_counts[zlib.crc32(word) % shared_ids] -= frequency + _SMOOTHING
    return counts, Lexicon(
        words,
        frequencies,
        num_dedicated,
        bucket_counts + _SMOOTHING / shared_ids,
        *(total or 0 for total in totals),
    )


def _encode(texts: pa.Array, lexicon: Lexicon) -> tuple:
    """Return each text's packed ids, the summed log counts of its tokens in ``lexicon``, and its remaining words."""
    words, offsets = split_words(texts, lower=True)
    ranks = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
    is_missing = ranks < 0
    ids = lexicon.ids(words, ranks)
    log_counts = np.append(np.log10(lexicon.counts + _SMOOTHING), 0)[ranks]
    eos_bytes = np.array(_END_ID, ids.dtype).tobytes()
    return (
        [token_ids.tobytes() + eos_bytes for token_ids in np.split(ids, offsets[1:-1])],
        segment_sums(log_counts, offsets) + np.log10(lexicon.texts + _SMOOTHING),
        pa.ListArray.from_arrays(
            lengths_to_offsets(is_missing)[offsets], words.filter(is_missing)
        ),
    )


def _unpack_token_ids(
    packed: pa.Array, model: LogBilinear
) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), id_dtype = flatten_bytes(packed), _token_id_dtype(
        len(model.unigram)
    )
    return np.frombuffer(data, id_dtype), offsets // id_dtype.itemsize


def _train_round(shards: DataFrame, model: LogBilinear) -> LogBilinear:
    """Train a model replica on each shard and average each vector over the replicas that updated it."""
    component_cols = [f"component_{index}" for index in range(EMBEDDING_DIM)]

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = _unpack_token_ids(
            shard.sort_by("ids")["ids"].combine_chunks(), model
        )
        weights = model.trained(ids, offsets, seed=shard["shard"][0].as_py()).table
        updated_rows = np.flatnonzero((weights != model.table).any(axis=1))
        return pa.table(
            [updated_rows, *weights[updated_rows].T], names=["vector", *component_cols]
        )

    updates_df = shards.groupBy("shard").applyInArrow(
        train_shard, f"vector long, {' float, '.join(component_cols)} float"
    )
    vector_ids, *means = (
        updates_df.groupBy("vector").avg(*component_cols).toArrow().columns
    )
    weights = model.table.copy()
    weights[vector_ids.to_numpy()] = np.column_stack(means)
    return replace(model, table=weights)


def train_model(
    texts: DataFrame, unigram: np.ndarray, shard_tokens: int
) -> LogBilinear:
    """Train one epoch on deduplicated packed ``ids`` using parameter averaging (McDonald, Hall and Mann, 2010).

    Texts are sharded by hash, so the result does not depend on how the input is partitioned.
    Shards are processed in rounds of increasing size, each starting from the previous round's averaged model.
    """
    model = LogBilinear.untrained(unigram)
    with scratch_scope():
        distinct_df, metrics = observe_metrics(
            texts.distinct(), bytes=zeroifnull(F.sum(length("ids")))
        )
        distinct_df = materialize(distinct_df)
        num_shards = -(
            metrics.get["bytes"]
            // -(shard_tokens * _token_id_dtype(len(unigram)).itemsize)
        )
        sharded_df, next_shard = (
            distinct_df.withColumn(
                "shard", pmod(xxhash64("ids"), lit(num_shards)).cast("int")
            ),
            0,
        )
        for round_index in count():
            if next_shard >= num_shards:
                return model
            round_size = min(_ROUND_GROWTH_FACTOR**round_index, num_shards - next_shard)
            # Partition by id: hash partitioning would give some tasks several shards and others none.
            round_df = sharded_df.filter(
                col("shard").between(next_shard, next_shard + round_size - 1)
            ).repartitionById(round_size, "shard")
            model, next_shard = _train_round(round_df, model), next_shard + round_size


def _log_likelihood_ratio(packed: pa.Array, model: LogBilinear) -> list[np.ndarray]:
    """Return each text's log10 likelihood ratio of the model to the unigram baseline."""
    ids, offsets = _unpack_token_ids(packed, model)
    return [
        segment_sums(
            model.log_probabilities(ids, offsets) - np.log(model.unigram)[ids], offsets
        )
        / np.log(10)
    ]


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    own_ids: int = 1 << 15,
    lookup_size: int = 1 << 18,
    shard_tokens: int = 1 << 21,
    shared_ids: int = 1 << 14,
) -> DataFrame:
    """Train on the documents where ``learn_from`` is true, then replace every ``text`` with its scores.

    ``score`` is the text's log10 probability under the model, and ``base_score`` under the smoothed unigram.
    ``n_tokens`` counts the text's tokens, ``n_known`` those seen in training, and ``train_tokens`` all training
    tokens. A null or empty text is just the EOS token. Duplicate rows all count towards the unigram but are
    deduplicated for network training. With no training data, both scores are 0. No id column is required.

    ``own_ids`` (dedicated ids) and ``shared_ids`` (hash buckets) set the model size, and ``shard_tokens`` the target
    number of tokens per training task. Counts for up to ``lookup_size`` frequent words are sent to executors in the
    task closure; the rest are looked up with a join.
    """
    if not (_FIRST_WORD_ID <= own_ids <= lookup_size and shared_ids > 0):
        raise ValueError(
            "There must be ids of both kinds, and no more own ones than the lookup holds"
        )
    counts, lexicon = count_tokens(
        documents.filter(learn_from), own_ids, shared_ids, lookup_size
    )
    unigram = lexicon.unigram()

    encoded_col = unique_column_name(documents, "coded")
    is_train_col = unique_column_name(documents, "learn")
    encode_expr = map_chunks(
        lambda texts: _encode(texts, lexicon),
        "ids binary, log_counts double, missing array<binary>",
        text_bytes(),
        limit=2 * CHUNK_BYTES,
    )
    encoded_df, row_id_col = materialize_with_row_ids(
        documents.withColumns(
            {is_train_col: learn_from, encoded_col: encode_expr}
        ).drop("text")
    )
    ids = col(f"{encoded_col}.ids")
    model = train_model(
        encoded_df.filter(is_train_col).select(ids), unigram, shard_tokens
    )

    missing_stats_col = unique_column_name(encoded_df, "joined")
    log_ratio_col = unique_column_name(encoded_df, "gain")
    missing_df = encoded_df.select(
        row_id_col, explode(f"{encoded_col}.missing").alias("token")
    ).join(counts, "token", "left")
    missing_stats = struct(
        count_if(col("count").isNull()).alias("unknown"),
        F.sum(log10(zeroifnull("count") + _SMOOTHING)).alias("log_counts"),
    )
    missing_stats_df = materialize(
        missing_df.groupBy(row_id_col).agg(missing_stats.alias(missing_stats_col))
    )
    bytes_per_id = _token_id_dtype(len(unigram)).itemsize
    scored_df = encoded_df.withColumns(
        {
            log_ratio_col: map_chunks(
                lambda packed: _log_likelihood_ratio(packed, model),
                "gain double",
                ids,
                limit=CHUNK_BYTES // 4,
            )["gain"],
            encoded_col: struct(
                expr(f"length({encoded_col}.ids) DIV {bytes_per_id} AS tokens"),
                f"{encoded_col}.log_counts",
            ),
        }
    )

    num_tokens = col(f"{encoded_col}.tokens")
    log_counts = col(f"{encoded_col}.log_counts") + zeroifnull(
        f"{missing_stats_col}.log_counts"
    )
    base_score = log_counts - num_tokens * float(np.log10(lexicon.mass()))
    scores = struct(
        num_tokens.alias("n_tokens"),
        (
            num_tokens
            - zeroifnull(f"{missing_stats_col}.unknown")
            - int(not lexicon.texts)
        ).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + col(log_ratio_col) if lexicon.texts else base_score).alias(
            "score"
        ),
    )
    return with_struct_fields(
        scored_df.join(missing_stats_df, row_id_col, "left"), scores
    ).drop(row_id_col, encoded_col, is_train_col, missing_stats_col, log_ratio_col)
