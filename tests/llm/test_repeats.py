"""Check word-level and byte-level substring deduplication against brute-force window counts."""

import hashlib
import random
from itertools import compress

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import lit

from furlong.llm import queries
from furlong.llm.repeats import assign_buckets, find_representative_windows
from furlong.llm.substring_dedup import remove_repeated_words
from furlong.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import slow
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def kept(items, flags):
    return compress(items, (not flag for flag in flags))


def removed(row: dict) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in row["removed"]]


def generate_repetitive_texts(
    tokens: list[str], width: int, separator: str
) -> list[str | None]:
    """Generate texts with repeats below, at and above ``width`` tokens, varying their position and period."""
    rng = random.Random(width)
    token_iter = iter(tokens)

    def take(count: int) -> list[str]:
        return [next(token_iter) for _ in range(count)]

    texts = []
    for size in (width - 1, width, width + 1, width + width // 3, 2 * width, 5 * width):
        shared = take(size)
        texts += [
            shared + take(9),
            take(rng.randrange(width)) + shared,
            take(3) + shared + take(width),
        ]
    for period in (1, 2, 7, width // 4, width // 4 + 1, width - 1, width + 1):
        for size in (width + period - 1, width + period, 3 * width + 5):
            texts.append(take(5) + (take(period) * size)[:size] + take(5))
    common = take(3 * width)
    texts += [
        take(4) + common[rng.randrange(width) : -rng.randrange(1, width)] + take(4)
        for _ in range(40)
    ]
    original = take(10 * width)
    for _ in range(6):
        texts.append(
            [
                token if rng.random() > 0.7 / width else next(token_iter)
                for token in original
            ]
        )
    # A passage split across two consecutive texts must not count as a duplicate.
    passage = take(width)
    texts += [
        passage,
        take(width) + passage[: width // 2],
        passage[width // 2 :] + take(width),
    ]
    joined = [separator.join(text) for text in texts]
    return [*joined, joined[0], joined[0], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_windows"), [(35, 8, 20_000), (35, 3, 40), (5, 8, 3)]
)
def test_word_dedup_matches_brute_force(
    spark, many_slices, window, minimiser, bucket_windows
):
    texts = generate_repetitive_texts(generate_prose(1, 9000).split(), window, " \n")
    corpus = documents(
        spark, texts, ids=[None, 7] * (len(texts) // 2) + [7] * (len(texts) % 2)
    )
    words = [slow.words(text) for text in texts]
    result = collect_sorted(
        remove_repeated_words(corpus, window, minimiser, bucket_windows)
    )
    for row, doc_words, flags in zip(
        result, words, slow.mark_repeated_windows(words, window), strict=True
    ):
        assert (row["n_words"], row["n_removed"], removed(row)) == (
            len(doc_words),
            sum(flags),
            slow.spans(flags),
        )
        assert row["kept_text"] == " ".join(kept(doc_words, flags))


@pytest.mark.parametrize(
    ("length", "alphabet", "bucket_windows", "reported"),
    [
        (400, "abcdefghé漢 \n", 20_000, 250),
        (64, "abcdefgh", 50, 30),
        (17, "ab", 200, None),
    ],
)
def test_byte_dedup_matches_brute_force(
    spark, many_slices, configure, length, alphabet, bucket_windows, reported
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    texts = generate_repetitive_texts(
        random.Random(2).choices(alphabet, k=60_000), length, ""
    )
    if reported:
        texts += generate_repetitive_texts(
            random.Random(3).choices(alphabet, k=60_000), reported, ""
        )
    encoded = [(text or "").encode() for text in texts]
    corpus = documents(spark, texts, [None] * len(texts)).withColumn(
        "N_REPEATED", lit("mine")
    )
    result = collect_sorted(
        remove_repeated_bytes(corpus, length, bucket_windows, reported)
    )
    for row, doc_bytes, flags in zip(
        result, encoded, slow.mark_repeated_windows(encoded, length), strict=True
    ):
        assert (row["n_bytes"], row["n_removed"], removed(row)) == (
            len(doc_bytes),
            sum(flags),
            slow.spans(flags),
        )
        assert row["kept_bytes"] == bytes(kept(doc_bytes, flags))
    if reported:
        assert [row["n_repeated"] for row in result] == list(
            map(sum, slow.mark_repeated_windows(encoded, reported))
        )


def test_hash_collisions_do_not_merge_distinct_windows():
    windows = sliding_window_view(np.array([1, 2, 1, 2, 3, 1, 2, 3]), 2)
    starts = np.arange(len(windows))
    representatives = find_representative_windows(
        windows, starts, hashes=np.zeros(len(starts))
    )
    assert (windows[representatives] == windows).all()
    assert len(set(representatives)) == len(np.unique(windows, axis=0))


def test_bucketing_splits_hot_keys_and_skips_singleton_runs(spark):
    runs = spark.range(3000).selectExpr(
        "greatest(id, 999) AS key", "id AS row", "0 AS first", "10 AS windows"
    )
    assigned = assign_buckets(
        runs.selectExpr("*", "false AS recurs"), bucket_windows=1000
    )
    bucket_sizes = [
        row[1]
        for row in assigned.selectExpr("inline(runs)")
        .groupBy("bucket")
        .sum("windows")
        .collect()
    ]
    assert sum(bucket_sizes) == 10_000
    assert max(bucket_sizes) < 1500


def test_substring_dedup_query_matches_reference(spark, sample_dir, sample_texts):
    words = [slow.words(text) for text in sample_texts]
    result = collect_sorted(queries.substring_dedup(spark, sample_dir), "doc_id")
    for row, doc_words, flags in zip(
        result, words, slow.mark_repeated_windows(words, 35), strict=True
    ):
        digest = hashlib.sha256(" ".join(kept(doc_words, flags)).encode()).hexdigest()
        assert (row["n_words"], row["n_removed"], row["kept_sha256"]) == (
            len(doc_words),
            sum(flags),
            digest,
        )


def test_suffix_array_dedup_query_matches_reference(spark, sample_dir, sample_texts):
    encoded = [memoryview((text or "").encode()) for text in sample_texts]
    result = collect_sorted(queries.suffix_array_dedup(spark, sample_dir), "doc_id")
    for row, doc_bytes, flags in zip(
        result, encoded, slow.mark_repeated_windows(encoded, 400), strict=True
    ):
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (
            len(doc_bytes),
            sum(flags),
            len(slow.spans(flags)),
        )
        assert (
            row["kept_sha256"]
            == hashlib.sha256(bytes(kept(doc_bytes, flags))).hexdigest()
        )
    assert [row["n_repeated"] for row in result] == list(
        map(sum, slow.mark_repeated_windows(encoded, 250))
    )
