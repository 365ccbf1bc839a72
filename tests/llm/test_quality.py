"""Tests for the byte-level quality classifier and the quality rules, including their isolation forest."""

import math
import re
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from furlong.llm import queries
from furlong.llm.inputs import read_table
from furlong.llm.quality_classifier import (
    ByteNetwork,
    fit_network,
    sample_labelled_texts,
    score_quality,
    train_classifier,
)
from furlong.llm.quality_rules import (
    IsolationForest,
    apply_quality_rules,
    calibrate_threshold,
    with_rule_statistics,
)
from tests.llm import slow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    labels,
    generate_prose,
)
from tests.support import read_rows


def generate_spam(seed: int, num_words: int) -> str:
    """Generate synthetic low-quality text by inserting symbols between words."""
    return generate_prose(seed, num_words).replace(" ", "$$$ ")


def test_scores_match_reference_convolution():
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in ByteNetwork.untrained(rng).weights.items()
    }

    def encode_chunk(chunk: bytes) -> np.ndarray:
        activations = [
            weights["filters"] @ weights["embedding"][list(window)].ravel()
            for window in slow.windows(chunk, 5)
        ]
        pooled = np.max(activations, axis=0) + weights["filter_bias"]
        return np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def predict_probability(text: bytes) -> float:
        text = text.ljust(196, b"\xff")
        chunk_features = [
            encode_chunk(text[start : start + 196])
            for start in [*range(0, len(text) - 196, 192), len(text) - 196]
        ]
        logit = (
            np.concatenate(
                [np.mean(chunk_features, axis=0), np.max(chunk_features, axis=0)]
            )
            @ weights["output"]
        )
        return 1 / (1 + math.exp(-logit - weights["output_bias"][0]))

    texts = [
        generate_prose(size, 400).encode()[:size]
        for size in (0, 4, 196, 197, 388, 389, 1500)
    ]
    assert ByteNetwork(weights).probabilities(texts) == pytest.approx(
        list(map(predict_probability, texts))
    )


def test_anomaly_scores_match_reference_tree_traversal():
    points = np.random.default_rng(3).integers(0, 4, (32, 3)).astype(float)
    forest = IsolationForest.fit(points, trees=20, tree_rows=32)

    def average_path_length(size: int) -> float:
        return 2 * sum(1 / k for k in range(1, size)) - 2 * (size - 1) / size

    def path_length(tree: int, point: np.ndarray) -> float:
        node, depth, node_points = 1, 0, list(points)
        while depth < 5 and any(
            (other != node_points[0]).any() for other in node_points
        ):
            feature, split = forest.features[tree, node], forest.splits[tree, node]
            node_points = [
                other
                for other in node_points
                if (other[feature] > split) == (point[feature] > split)
            ]
            node = 2 * node + (point[feature] > split)
            depth = depth + 1
        return depth + average_path_length(len(node_points))

    expected = [
        2
        ** -(
            sum(path_length(tree, point) for tree in range(20))
            / 20
            / average_path_length(32)
        )
        for point in points
    ]
    assert forest.anomaly(points) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(np.float64)
        for name, values in ByteNetwork.untrained(rng).weights.items()
    }
    weights["output"] = rng.normal(size=weights["output"].shape)
    network = ByteNetwork(weights)
    texts = [generate_prose(1, 90).encode(), b"", generate_spam(2, 9).encode()]
    targets = np.array([1, 0, 0])

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        probabilities = ByteNetwork(
            weights | {name: weights[name] + perturbation}
        ).probabilities(texts)
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(texts, targets).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        ), name


def test_detects_spam_at_either_end_of_long_text():
    texts = [
        generate_prose(seed, 80)
        + " "
        + generate_spam(seed, 15 * (seed % 2))
        + generate_prose(-seed, 40)
        for seed in range(60)
    ]
    network = fit_network(
        [text.encode() for text in texts], 1 - np.arange(60) % 2, steps=80
    )
    clean_text = generate_prose(99, 20_000)
    scores = network.probabilities(
        [
            clean_text.encode(),
            (clean_text + generate_spam(5, 15)).encode(),
            (generate_spam(5, 15) + clean_text).encode(),
        ]
    )
    assert scores[0] > 0.7
    assert max(scores[1:]) < 0.3


def test_score_is_independent_of_other_texts_in_batch(spark):
    network = fit_network([b"good", b"$$$"], np.array([1, 0]), steps=5)
    texts = [
        *EDGE_CASE_TEXTS,
        *("x" * size for size in range(190, 198)),
        generate_prose(3, 500),
    ]
    scores = [
        row["score"]
        for row in collect_sorted(score_quality(documents(spark, texts), network))
    ]
    assert scores == pytest.approx(
        [network.probabilities([(text or "").encode()])[0] for text in texts], abs=1e-5
    )


def test_training_sample_is_bounded_and_ignores_null_labels(spark):
    corpus = documents(
        spark, ["x" * 10] * 30 + ["y" * 900, "z"], [*range(28), 0, 0, 30, None]
    )
    labels_df = labels(
        spark,
        [
            *((doc_id, 1) for doc_id in range(1, 31)),
            (0, 1),
            (0, 0),
            (0, None),
            (None, 1),
        ],
    )
    assert (
        sorted(
            sample_labelled_texts(corpus, labels_df, 99, 10_000)["quality"].to_pylist()
        )
        == [0.5] + [1] * 28
    )
    assert len(sample_labelled_texts(corpus, labels_df, 5, 10_000)) == 5
    assert (
        sample_labelled_texts(corpus, labels_df, 99, 105)["text"].to_pylist()
        == [b"x" * 10] * 10
    )


def test_scores_are_one_half_without_labels(spark):
    corpus = documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(corpus, train_classifier(corpus, labels(spark, [])))
    assert {row["score"] for row in collect_sorted(scored_df)} == {0.5}


def test_classifier_recall_on_held_out_labels(spark, sample_dir):
    """Use the largest sample, since the others hold out too few low-quality documents to measure recall."""
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    quality_by_doc_id = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    rows = collect_sorted(queries.quality_classifier(spark, data_dir), "doc_id")
    assert len(rows) == len(read_rows(data_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for quality, min_recall in ((0, 0.9), (1, 0.99)):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and quality_by_doc_id.get(row["doc_id"]) == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0


def test_rule_counts_match_worked_example(spark):
    [row] = collect_sorted(
        with_rule_statistics(documents(spark, ["a b c é#\na b c é#\n \n \nz a b"]))
    )
    counts = [
        row[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    assert counts == [11, 13, 2, 1, 8]


def test_rule_counts_on_edge_case_texts_and_threshold_boundaries(spark):
    distinct_words = [f"w{index}" for index in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        ["a"] * 25 + distinct_words[:25],
        ["a"] * 26 + distinct_words[:25],
    ]
    texts = [*map(" ".join, boundary_cases), *EDGE_CASE_TEXTS]
    rows = collect_sorted(with_rule_statistics(documents(spark, texts)))
    assert [row["base_failed"] for row in rows[:4]] == [True, False, False, True]
    for row, text in zip(rows, texts, strict=True):
        assert slow.rule_counts(text).items() <= row.items()


def extra_quality_counts(text: str | None) -> dict:
    content = (text or "").encode()
    words = content.split()
    return {
        "n_lines": sum(bool(line.strip()) for line in content.split(b"\n")),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(
            word == next_word for word, next_word in pairwise(words)
        ),
        "n_capitals": len(re.findall(b"[A-Z]", content)),
        "n_digits": len(re.findall(b"[0-9]", content)),
        "n_punctuation": len(re.findall(b"[-!\"'(),./:;?]", content)),
    }


def test_counts_do_not_leak_between_texts_in_batch(spark):
    rng, fragments = np.random.default_rng(3), [
        "a ",
        "a ",
        "b\n",
        "B",
        "é#",
        "7.",
        " ",
        "\n",
        "\r\n",
        "\x1c",
        "\xa0",
    ]
    random_texts = [
        "".join(rng.choice(fragments, rng.integers(40))) for _ in range(600)
    ]
    for texts in (
        [*random_texts, *EDGE_CASE_TEXTS, *["a b c"] * 3],
        [None, ""],
        [" \n "],
        ["a", "a", "a a"],
    ):
        rows = collect_sorted(with_rule_statistics(documents(spark, texts).coalesce(1)))
        for row, text in zip(rows, texts, strict=True):
            assert (
                slow.rule_counts(text) | extra_quality_counts(text)
            ).items() <= row.items()


def test_isolation_forest_detects_outliers_and_handles_identical_points():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 0], [0, -9, 9]]]
    )
    assert set(
        np.argsort(IsolationForest.fit(points, 100, 256).anomaly(points))[-2:]
    ) == {500, 501}
    for size in (0, 1, 40):
        assert IsolationForest.fit(np.ones((size, 3)), 5, 256).anomaly(
            points
        ) == pytest.approx(0.5)


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    scored_df = spark.sql(
        "SELECT *, false AS base_failed FROM VALUES (0, .4D), (1, .5D), (2, .7D) AS t(doc_id, anomaly)"
    )
    assert calibrate_threshold(
        scored_df, labels(spark, [(0, 1), (1, 1), (2, 0)])
    ) == pytest.approx(0.6, abs=0.002)
    assert calibrate_threshold(
        scored_df, labels(spark, [(0, 1), (1, 0), (2, 0), (1, None)])
    ) == pytest.approx(0.45, abs=0.002)
    assert (
        calibrate_threshold(scored_df, labels(spark, [(0, 1)]))
        == calibrate_threshold(scored_df, labels(spark, []))
        == math.inf
    )


def test_rejects_heavily_duplicated_outlier(spark):
    texts = (
        [generate_prose(seed, 60 + seed) for seed in range(200)]
        + [generate_spam(seed, 80) for seed in range(6)]
        + [generate_spam(7, 80)] * 150
    )
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 200)) for doc_id in range(0, 206, 2)]
    )
    kept_flags = [
        row["kept"]
        for row in collect_sorted(
            apply_quality_rules(documents(spark, texts), labels_df)
        )
    ]
    assert sum(kept_flags[:200]) >= 197
    assert not any(kept_flags[200:])


def test_quality_rules_query_on_sample_data(
    spark, sample_dir, sample_texts, sample_quality
):
    rows = collect_sorted(queries.quality_rules(spark, sample_dir), "doc_id")
    for row, text in zip(rows, sample_texts, strict=True):
        assert slow.rule_counts(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])
    for quality, min_recall in ((0, 0.85), (1, 0.97)):
        predictions = [
            row["kept"]
            for row in rows
            if not row["base_failed"] and sample_quality.get(row["doc_id"]) == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0


def test_isolation_forest_recall_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    corpus, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = apply_quality_rules(corpus, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out_rows = (
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    for quality, min_recall in ((0, 0.85), (1, 0.97)):
        predictions = [
            row["kept"] for row in held_out_rows if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0
