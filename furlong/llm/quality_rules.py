"""Rule-based quality filtering, with an isolation forest over the rule statistics (Liu, Ting and Zhou, 2008).

Two fixed rules reject texts that are too short or too repetitive. The forest scores the rest: random splits
isolate an outlier in few steps, so a short mean path length indicates an anomaly. Labels only set the threshold.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor

from furlong.llm.batches import (
    lengths_to_offsets,
    map_chunks,
    byte_lengths,
    flatten_bytes,
    split_words,
    window_starts,
)
from furlong.llm.frames import (
    ASCII_WHITE_SPACE,
    materialize_with_row_ids,
    text_bytes,
    with_struct_fields,
    with_quality_labels,
)
from furlong.llm.sampling import sample_by_hash
from furlong.sources.scratch import scratch_scope

_STATISTICS = """
    n_words word_chars n_symbols n_dup_lines n_repeat_words
    n_lines n_distinct_words n_doubled_words n_capitals n_digits n_punctuation
""".split()

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": b"!\"'(),-./:;?",
}

# The non-leading bytes of a multi-byte UTF-8 character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Small enough for a chunk's word hash tables to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10

# Forest features are ratios, since length alone is not an anomaly. Repeated trigrams have a fixed rule instead.
_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_distinct_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_symbols + n_punctuation + n_digits", "word_chars"),
)

# Candidate thresholds are multiples of 1 / _THRESHOLD_GRID_SIZE.
_THRESHOLD_GRID_SIZE = 1000


def _codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as integer codes below ``len(values)``."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _codes(pa.array(first << 32 | second))


def _codes_by_text(
    items: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary code of each (text, item) pair and the number of distinct items per text."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes = _pair_codes(text_indices, _codes(items))
    text_index_by_code = np.zeros(codes.max(initial=-1) + 1, np.int64)
    text_index_by_code[codes] = text_indices
    return codes, np.bincount(text_index_by_code, minlength=len(offsets) - 1)


def _count_by_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the positions that fall within each text. ``positions`` must be sorted in ascending order."""
    return np.diff(np.searchsorted(positions, offsets))


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    codes, distinct_counts = _codes_by_text(words, offsets)
    bigram_starts = window_starts(offsets, 2)
    trigram_starts = window_starts(offsets, 3)
    # An n-gram can only repeat if its prefix does, so prune the candidates after each additional word.
    ngram_codes = codes[trigram_starts]
    for shift in (1, 2):
        ngram_codes = _pair_codes(ngram_codes, codes[trigram_starts + shift])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        trigram_starts = trigram_starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[trigram_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": np.diff(offsets),
        "n_distinct_words": distinct_counts,
        "n_doubled_words": _count_by_text(
            bigram_starts[codes[bigram_starts] == codes[bigram_starts + 1]], offsets
        ),
        "n_repeat_words": _count_by_text(np.flatnonzero(in_repeated_trigram), offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    lines = lines_by_text.flatten()
    is_non_blank = byte_lengths(pc.ascii_ltrim_whitespace(lines.view(pa.string()))) > 0
    offsets = lengths_to_offsets(is_non_blank)[lines_by_text.offsets.to_numpy()]
    _, distinct_counts = _codes_by_text(lines.filter(is_non_blank), offsets)
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": np.diff(offsets) - distinct_counts,
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)

    def count_bytes(byte_class: bytes) -> np.ndarray:
        mask = data.translate(bytes(byte in byte_class for byte in range(256)))
        return _count_by_text(np.flatnonzero(np.frombuffer(mask, bool)), offsets)

    counts = {
        name: count_bytes(byte_class) for name, byte_class in _CHARACTER_CLASSES.items()
    }
    return counts | {
        "word_chars": np.diff(offsets)
        - count_bytes(ASCII_WHITE_SPACE.encode() + _UTF8_CONTINUATION_BYTES)
    }


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    counts = _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
    return [counts[name] for name in _STATISTICS]


def with_rule_statistics(
    documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the counts used by the rules (all 0 for a null or empty text) and the ``base_failed`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the
    words in a trigram that occurs more than once in the text. ``base_failed`` flags a text with fewer than
    ``min_words`` words, or with more than ``max_repeat_percent`` of its words in repeated trigrams.
    """
    schema = ", ".join(f"{name} long" for name in _STATISTICS)
    statistics = with_struct_fields(
        documents,
        map_chunks(_compute_statistics, schema, text_bytes(), limit=_CHUNK_BYTES),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return statistics.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def _feature_array() -> Column:
    return array(
        *(
            expr(f"({numerator}) / greatest({denominator}, 1)")
            for numerator, denominator in _FEATURES
        )
    )


def _expected_depth(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Array-backed complete binary trees, one tree per row: node ``n`` has children ``2n`` and ``2n + 1``.

    A branch that terminates early routes every point left, down to a leaf that stores its path length.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_rows: int, seed: int = 0
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        height = math.ceil(math.log2(max(sample_size, 1)))
        shape = (trees, 1 << height)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            _expected_depth(sample_size),
        )

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == height or not len(splittable_features):
                forest.path_lengths[tree, (node << height - depth) - (1 << height)] = (
                    depth + _expected_depth(len(samples))
                )
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            values = samples[:, feature]
            split = rng.uniform(values.min(), values.max())
            forest.features[tree, node], forest.splits[tree, node] = feature, split
            build_subtree(tree, 2 * node, depth + 1, samples[values <= split])
            build_subtree(tree, 2 * node + 1, depth + 1, samples[values > split])

        for tree in range(trees):
            build_subtree(
                tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, and 0.5 if fitted on under two points."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        n_leaves = self.splits.shape[1]
        flat_points = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for features, splits, lengths in zip(
            self.features, self.splits, self.path_lengths, strict=True
        ):
            nodes = np.ones(len(points), dtype=np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_points[row_offsets + features[nodes]] > splits[nodes]
                )
            total_path_length += lengths[nodes - n_leaves]
        return 2 ** (-total_path_length / len(self.splits) / self.usual_length)


def fit_forest(
    statistics: DataFrame, trees: int = 400, tree_rows: int = 32
) -> IsolationForest:
    """Fit each tree on ``tree_rows`` of at most ``trees * tree_rows`` sampled documents that pass the fixed rules.

    Trees are small because low-quality documents form clusters, whose members would mask each other in a large
    sample. Feature vectors are deduplicated for the same reason.
    """
    features = (
        statistics.filter("NOT base_failed")
        .select(_feature_array().alias("point"))
        .distinct()
    )
    with scratch_scope():
        sample = sample_by_hash(
            features, "point", trees * tree_rows, at_most=statistics.count()
        ).toArrow()
    points = (
        sample["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_FEATURES))
    )
    return IsolationForest.fit(points, trees, tree_rows)


def score_anomaly(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add the forest's ``anomaly`` score."""

    def score_batch(points: pa.Array) -> list[np.ndarray]:
        return [forest.anomaly(points.flatten().to_numpy().reshape(len(points), -1))]

    return with_struct_fields(
        statistics, map_chunks(score_batch, "anomaly double", _feature_array())
    )


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the anomaly rejection threshold that minimises misclassifications over all labelled documents.

    Ties are broken by taking the middle threshold. If rejecting nothing is also optimal, as it is when no
    document is labelled as poor quality, the threshold is infinite.
    """
    labelled = with_quality_labels(
        scored.filter("NOT base_failed").select("doc_id", "anomaly").distinct(), labels
    )
    score_bin = floor(col("anomaly") * _THRESHOLD_GRID_SIZE).alias("step")
    # Net cost of keeping the documents in each score bin instead of rejecting them.
    costs = np.zeros(_THRESHOLD_GRID_SIZE + 1)
    for index, cost in (
        labelled.groupBy(score_bin).agg(F.sum(1 - 2 * col("quality"))).collect()
    ):
        costs[index] = cost
    errors = np.concatenate([[0], np.cumsum(costs)]).round(6)
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        math.inf
        if best_bins[-1] == len(costs)
        else float(best_bins[len(best_bins) // 2] / _THRESHOLD_GRID_SIZE)
    )


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, trees: int = 400, tree_rows: int = 32
) -> DataFrame:
    """Replace ``text`` with the ``with_rule_statistics`` columns, the ``anomaly`` score and the ``kept`` flag.

    ``labels (doc_id, quality)`` calibrate the threshold; null ids and labels are ignored, and conflicting labels
    are averaged. Without labels, only the fixed rules reject documents. A null or empty text fails those rules,
    and identical texts get the same result. Texts are read only once.
    """
    statistics, row_id_col = materialize_with_row_ids(
        with_rule_statistics(documents).drop("text")
    )
    scored = score_anomaly(
        statistics.drop(row_id_col), fit_forest(statistics, trees, tree_rows)
    )
    return scored.withColumn(
        "kept",
        ~col("base_failed") & (col("anomaly") < calibrate_threshold(scored, labels)),
    )
