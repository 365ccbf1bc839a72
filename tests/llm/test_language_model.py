"""Tests that the language model is normalised, learns from context, and uses exact token counts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit, nullif

from furlong.llm import queries
from furlong.llm.language_model import count_tokens, score_texts
from furlong.llm.log_bilinear import EMBEDDING_DIM, LogBilinear
from tests.llm import slow
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def generate_markov_words(seed: int, num_words: int = 300) -> list[str]:
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng, word_id = random.Random(seed), 0
    return [
        f"w{(word_id := (2 * word_id + rng.randrange(2)) % 31)}"
        for _ in range(num_words)
    ]


def test_trained_next_token_probabilities_sum_to_one():
    vocab_size = 300
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 40_000), vocab_size) - 1
    ids[1::2] = ids[::2]
    untrained = LogBilinear.untrained((np.bincount(ids) + 1) / (len(ids) + vocab_size))
    trained = untrained.trained(ids, np.array([0, len(ids)]), seed=0)
    continuations = np.column_stack(
        [np.full(vocab_size, 2), np.full(vocab_size, 5), np.arange(vocab_size)]
    ).ravel()
    before, after = (
        model.log_probabilities(continuations, 3 * np.arange(vocab_size + 1))[2::3]
        for model in (untrained, trained)
    )
    assert np.exp(before) == pytest.approx(untrained.unigram, rel=1e-4)
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-5)
    assert after[5] > before[5]


def test_probabilities_match_reference_softmax_for_ids_above_16_bits():
    vocab_size, rng = 70_000, np.random.default_rng(1)
    model = LogBilinear.untrained(rng.dirichlet(np.ones(vocab_size)))
    model.table[:] = rng.normal(scale=0.3, size=model.table.shape)
    ids = np.array([69_999, 3, 65_536, 0], dtype=np.uint32)
    context = [vocab_size, vocab_size]
    for token, log_prob in zip(
        ids, model.log_probabilities(ids, np.array([0, len(ids)])), strict=True
    ):
        predicted = (
            model.table[context].ravel().astype(float)
            @ model.table[-2 * EMBEDDING_DIM :]
        )
        predicted[0] = 1
        token_scores = (
            np.exp(model.table[vocab_size + 1 : 2 * vocab_size + 1] @ predicted)
            * model.unigram
        )
        class_scores = np.exp(
            model.table[2 * vocab_size + 1 : -2 * EMBEDDING_DIM] @ predicted
        )
        class_scores *= np.bincount(model.class_of, model.unigram)
        class_id = model.class_of[token]
        expected = (
            class_scores[class_id]
            / class_scores.sum()
            * token_scores[token]
            / token_scores[model.class_of == class_id].sum()
        )
        assert np.exp(log_prob) == pytest.approx(expected, rel=1e-4)
        context = [token, context[0]]


def test_word_probabilities_sum_to_unigram_probability_of_their_id(spark):
    counts_df, lexicon = count_tokens(
        documents(spark, [generate_prose(1, 3000)]),
        own_ids=8,
        shared_ids=16,
        lookup_size=20,
    )
    word_counts = counts_df.filter("length(token) > 0").toArrow()
    tokens = word_counts["token"].combine_chunks().cast(pa.binary())
    ids = lexicon.ids(
        tokens, pc.index_in(tokens, lexicon.words).fill_null(-1).to_numpy()
    )
    unseen_mass = np.repeat([0, 0.5 / 16], [7, 16])
    smoothed_counts = (
        np.bincount(ids, word_counts["count"].to_numpy() + 0.5)[1:] + unseen_mass
    )
    assert smoothed_counts / lexicon.mass() == pytest.approx(lexicon.unigram()[1:])


def test_words_with_shared_ids_are_predicted_from_context(spark):
    texts = [" ".join(generate_markov_words(seed)) for seed in range(600)] + [
        " ".join(reversed(generate_markov_words(0)))
    ]
    rows = collect_sorted(
        score_texts(
            documents(spark, texts),
            col("place").between(1, 599),
            own_ids=1,
            shared_ids=500,
        )
    )
    assert rows[-1]["score"] < rows[0]["base_score"] < 1.5 * rows[0]["score"] < 0


def test_learns_word_order_across_shards_regardless_of_partitioning(spark):
    texts = [" ".join(generate_markov_words(seed)) for seed in range(900)] + [
        " ".join(reversed(generate_markov_words(0)))
    ]
    corpus = documents(spark, texts)
    train_filter = col("place").between(1, 899)
    rows, coalesced_rows = (
        collect_sorted(score_texts(df, train_filter, shard_tokens=70_000))
        for df in (corpus, corpus.coalesce(1))
    )
    held_out_row, reversed_row = rows[0], rows[-1]
    assert held_out_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert (
        reversed_row["score"]
        < held_out_row["base_score"]
        < 2 * held_out_row["score"]
        < 0
    )
    assert [row["score"] for row in coalesced_rows] == pytest.approx(
        [row["score"] for row in rows], rel=1e-4
    )


def test_counts_are_exact_for_words_outside_lookup_table(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::-1],
        *(generate_prose(seed % 20, 80) for seed in range(30)),
    ]
    train_filter = nullif(col("place") % 3, lit(2)) == 1
    rows = collect_sorted(
        score_texts(documents(spark, texts, [None] * len(texts)), train_filter, 8, 20)
    )
    for row, expected in zip(
        rows, slow.unigram_scores(texts, texts[1::3]), strict=True
    ):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-12
        )
        assert row["score"] < 0


def test_scores_are_zero_without_training_data(spark):
    rows = collect_sorted(score_texts(documents(spark, EDGE_CASE_TEXTS), lit(False)))
    for row, expected in zip(
        rows, slow.unigram_scores(EDGE_CASE_TEXTS, []), strict=True
    ):
        assert {name: row[name] for name in [*expected, "score"]} == pytest.approx(
            expected | {"score": 0}
        )


def test_model_outperforms_unigram_on_held_out_documents(
    spark, sample_dir, sample_documents, sample_texts
):
    rows = collect_sorted(queries.language_model_scores(spark, sample_dir), "doc_id")
    held_out_mask = [
        zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1 for row in sample_documents
    ]
    assert [row["held_out"] for row in rows] == held_out_mask
    train_texts = [
        text
        for text, is_held_out in zip(sample_texts, held_out_mask)
        if not is_held_out
    ]
    for row, expected in zip(
        rows, slow.unigram_scores(sample_texts, train_texts), strict=True
    ):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-12
        )
    held_out_rows = [row for row in rows if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out_rows) > 0.1 * sum(
        row["n_tokens"] for row in held_out_rows
    )
