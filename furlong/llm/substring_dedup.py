"""Word-level substring deduplication using super-k-mer partitioning, as in k-mer counting (Li and Yan, 2015).

A window's *minimiser* is the minimum hash of its word n-grams. Identical windows share a minimiser, as do most
adjacent windows. Each run of consecutive windows with the same minimiser, a super-k-mer, is shuffled as one packed
string to that minimiser's bucket, where the windows are sorted and counted exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from furlong.llm.batches import (
    as_objects,
    split_words,
    iter_text_chunks,
    rolling_hashes,
    rolling_minima,
    window_starts,
)
from furlong.llm.frames import (
    materialize_with_row_ids,
    materialize,
    materialize_steps,
    text_bytes,
)
from furlong.llm.repeats import (
    BUCKET_WINDOWS,
    RUN_FIELDS,
    WindowUnit,
    assign_buckets,
    remove_spans,
    find_repeated_spans,
    build_runs,
)


def _super_kmers(chunk: pa.RecordBatch, window: int, minimiser: int) -> pa.RecordBatch:
    words, bounds = split_words(chunk["text"])
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_objects(encoded.dictionary)), np.uint64
    )
    ngram_hashes = rolling_hashes(word_hashes[encoded.indices.to_numpy()], minimiser)
    starts = window_starts(bounds, window)
    runs = build_runs(
        starts,
        rolling_minima(ngram_hashes, window - minimiser + 1)[starts],
        bounds,
        chunk["row"],
    )
    sorted_hashes = np.sort(ngram_hashes.view(np.int64))
    keys = runs["key"].to_numpy()
    is_repeated = (
        np.searchsorted(sorted_hashes, keys, "right")
        - np.searchsorted(sorted_hashes, keys)
        > 1
    )
    return runs.append_column("recurs", pa.array(is_repeated))


def remove_repeated_words(
    documents: DataFrame,
    window: int = 35,
    minimiser: int = 8,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Adds ``kept_text`` (the remaining words, joined by spaces), ``n_words``, ``n_removed`` and ``removed`` (the
    maximal spans of word positions, end exclusive). Words are split on ASCII whitespace and compared without
    normalisation. All occurrences are removed, including the first, so duplicate rows are emptied unless they are
    shorter than a window. Null or empty text has no words. No ID column is required, and other columns pass through.

    ``minimiser`` (in words) and ``bucket_windows`` only control partitioning and do not affect the result.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("A window and its minimiser hold at least one word")

    def extract_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _super_kmers(chunk, window, min(minimiser, window))
            for chunk in iter_text_chunks(batches)
        )

    def build_bucketed_runs() -> DataFrame:
        return assign_buckets(
            materialize(texts.mapInArrow(extract_super_kmers, RUN_FIELDS)),
            bucket_windows,
        )

    spark = documents.sparkSession
    documents, row_id_col = materialize_with_row_ids(documents)
    texts = documents.select(col(row_id_col).alias("row"), text_bytes().alias("text"))
    spans = find_repeated_spans(
        texts, materialize_steps(spark, build_bucketed_runs), window, WindowUnit.WORDS
    )
    return remove_spans(documents, row_id_col, spans, WindowUnit.WORDS)
