"""Byte-level text quality classifier: a small convolutional neural network implemented in NumPy.

Each text is split into overlapping chunks that cover it completely. Each chunk passes through a byte embedding,
a convolution, max pooling and a hidden layer. The hidden activations are then mean- and max-pooled across chunks
to produce one probability per text. The model needs no tokenizer and is language-agnostic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, struct, xxhash64

from furlong.llm.batches import lengths_to_offsets, map_chunks, concat_ranges
from furlong.llm.frames import (
    materialize,
    text_bytes,
    with_struct_fields,
    with_quality_labels,
)
from furlong.llm.sampling import sample_by_hash
from furlong.sources.scratch import scratch_scope

# Minimum score to keep a document. Set low because dropping good text costs more than keeping some poor text.
MIN_QUALITY_SCORE = 0.3

_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24

# Chunks overlap by the kernel size minus one byte, so the convolution covers every position.
_STRIDE = 192
_CHUNK_SIZE = _STRIDE + _KERNEL - 1

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

_CHUNKS_PER_BATCH = 16


def _split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of all texts, one per row, and the number of chunks per text.

    The last chunk is aligned to the end of its text, since a chunk of mostly padding would look like repeated text.
    """
    padded = [text.ljust(_CHUNK_SIZE, _PADDING) for text in texts]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    counts = 1 - (np.diff(offsets) - _CHUNK_SIZE) // -_STRIDE
    starts = np.repeat(offsets[:-1], counts) + _STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    starts = np.minimum(starts, np.repeat(offsets[1:] - _CHUNK_SIZE, counts))
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), _CHUNK_SIZE)[
            starts
        ],
        counts,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN with weights keyed by name. Save them with ``np.savez(path, **network.weights)``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network that predicts 0.5 for every text."""
        weights = {
            "embedding": rng.normal(size=(256, _EMBEDDING)),
            "filters": rng.normal(size=(_FILTERS, _KERNEL * _EMBEDDING))
            / np.sqrt(_KERNEL * _EMBEDDING),
            "hidden": rng.normal(size=(_FILTERS, _HIDDEN)) / np.sqrt(_FILTERS),
            # Centre the pooled values: the maximum of a chunk's standard normal activations is about 2.
            "filter_bias": np.full(_FILTERS, -2),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(2 * _HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, counts = _split_into_chunks(texts)
        pooled, _ = self._pool(chunks)
        return _sigmoid(self._combine(pooled, counts)[-1].astype(np.float64))

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        chunks, counts = _split_into_chunks(texts)
        pooled, max_indices = self._pool(chunks)
        hidden, text_features, logits = self._combine(pooled, counts)
        text_indices = np.repeat(np.arange(len(texts)), counts)

        d_logits = (_sigmoid(logits) - labels) / len(texts)
        d_mean, d_max = np.hsplit(
            np.outer(d_logits, weights["output"])[text_indices], 2
        )
        is_max = hidden == text_features[text_indices, _HIDDEN:]
        tie_counts = np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1])[
            text_indices
        ]
        d_hidden = (
            d_mean / counts[text_indices, None] + d_max * is_max / tie_counts
        ) * (hidden > 0)
        d_pooled = (d_hidden @ weights["hidden"].T).astype(pooled.dtype)

        # Only the window selected by max pooling gets a gradient: accumulate it by kernel offset and byte value.
        max_windows = sliding_window_view(chunks, _KERNEL, axis=1)[
            np.arange(len(chunks))[:, None], max_indices
        ]
        bins = (
            np.arange(_FILTERS * _KERNEL).reshape(_FILTERS, _KERNEL) * 256 + max_windows
        )
        d_by_byte = np.bincount(
            bins.ravel(), np.repeat(d_pooled, _KERNEL), _FILTERS * _KERNEL * 256
        ).reshape(-1, 256)
        return {
            "embedding": d_by_byte.T @ weights["filters"].reshape(-1, _EMBEDDING),
            "filters": (d_by_byte @ weights["embedding"]).reshape(_FILTERS, -1),
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ text_features,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool each chunk, returning each filter's maximum activation and its position."""
        pooled, max_indices = [], []
        for batch in np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        ):
            embedded = (
                self.weights["embedding"].take(batch, axis=0).reshape(len(batch), -1)
            )
            windows = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
                :, ::_EMBEDDING
            ]
            flat_windows = np.ascontiguousarray(windows).reshape(
                -1, _KERNEL * _EMBEDDING
            )
            activations = (self.weights["filters"] @ flat_windows.T).reshape(
                _FILTERS, len(batch), _STRIDE
            )
            argmax = activations.argmax(axis=2, keepdims=True)
            pooled.append(np.take_along_axis(activations, argmax, axis=2)[:, :, 0].T)
            max_indices.append(argmax[:, :, 0].T)
        return np.concatenate(pooled) + self.weights["filter_bias"], np.concatenate(
            max_indices
        )

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, their mean and maximum per text, and the logit per text."""
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        starts = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(hidden, starts, dtype=np.float64) / counts[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(hidden, starts)])
        return (
            hidden,
            text_features,
            text_features @ self.weights["output"] + self.weights["output_bias"],
        )


def fit_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int = 400,
    batch_size: int = 24,
    lr: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on random mini-batches of whole texts, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments = dict.fromkeys(network.weights, 0.0)
    second_moments = dict.fromkeys(network.weights, 0.0)
    for step in range(1, steps + 1 if texts else 0):
        indices = rng.integers(len(texts), size=batch_size)
        step_size = (
            lr * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            [texts[index] for index in indices], labels[indices]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            network.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return network


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample whole labelled texts by a hash of their id, up to ``max_rows`` rows and ``max_bytes`` in total.

    Texts larger than an eighth of ``max_bytes`` are excluded so that no single text exhausts the byte budget.
    """
    id_hash = xxhash64("doc_id")
    labelled = with_quality_labels(documents.select("doc_id").distinct(), labels)
    with scratch_scope():
        ids = sample_by_hash(labelled, "doc_id", max_rows, at_most=labels.count())
        candidates = (
            documents.select("doc_id", text_bytes().alias("text"))
            .join(broadcast(ids), "doc_id")
            .distinct()
        )
        texts = materialize(
            candidates.select(
                "text", "quality", struct(id_hash, xxhash64("text")).alias("turn")
            )
        )
        sizes = texts.select("turn", length("text").alias("size")).filter(
            col("size") <= max_bytes // 8
        )
        running_totals = (
            sizes.orderBy("turn")
            .limit(max_rows)
            .withColumn("used", F.sum("size").over(Window.orderBy("turn")))
        )
        sample = texts.join(
            broadcast(running_totals.filter(col("used") <= max_bytes)), "turn"
        )
        return (
            sample.select("text", "quality")
            .toArrow()
            .sort_by([("text", "ascending"), ("quality", "ascending")])
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
) -> ByteNetwork:
    """Train on ``labels (doc_id, quality)`` using a sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    The text is the only input feature. Null ids and null labels are ignored, and conflicting labels are averaged.
    Texts larger than an eighth of ``max_bytes`` are excluded. With no labelled documents, every score is 0.5.
    """
    sample = sample_labelled_texts(documents, labels, max_rows, max_bytes)
    return fit_network(sample["text"].to_pylist(), sample["quality"].to_numpy(), steps)


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that the whole text is of good quality. Requires no shuffle.

    A null or empty text is scored as one chunk of padding, and identical texts get the same score.
    """
    scores = map_chunks(
        lambda texts: [network.probabilities(texts.to_pylist())],
        "score double",
        text_bytes(),
    )
    return with_struct_fields(documents, scores)
