"""A log-bilinear language model in NumPy, trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The context embeddings are combined linearly into a predicted vector. A token's score is the dot product of its
output vector with that prediction, plus its unigram log-probability. The softmax is factored into a class (a range
of frequency ranks) and a token within that class (Baltescu and Blunsom, 2015). Two small matrix products therefore
give exactly normalised probabilities, while training needs no normalisation.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from furlong.llm.batches import lengths_to_offsets, concat_ranges

EMBEDDING_DIM = 16

_CONTEXT_SIZE = 2

# Examples of the same class are trained in groups that share noise samples.
_NOISE, _GROUP, _GROUPS_PER_STEP = 8, 32, 64

_RATE, _MIXING_RATE, _DAMPING = 0.15, 0.01, 0.1
_SCORES_PER_BATCH = 1 << 16


def _build_contexts(ids: np.ndarray, offsets: np.ndarray, start_id: int) -> np.ndarray:
    """Return the ids preceding each token, nearest first, padded with ``start_id`` at the start of each text."""
    contexts = np.empty((len(ids), _CONTEXT_SIZE), dtype=np.int32)
    for position in range(_CONTEXT_SIZE):
        contexts[1:, position] = contexts[:-1, position - 1] if position else ids[:-1]
        contexts[offsets[:-1], position] = start_id
    return contexts


def _log_softmax_at(
    predicted: np.ndarray, outputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-softmax over ``outputs``, evaluated at each row's target."""
    log_probs = np.empty(len(targets))
    batch_size = _SCORES_PER_BATCH // len(outputs)
    for start in range(0, len(targets), batch_size):
        batch = slice(start, start + batch_size)
        logits = outputs @ predicted[batch].T
        logits -= logits.max(axis=0)
        target_logits = logits[targets[batch], np.arange(logits.shape[1])]
        log_probs[batch] = target_logits - np.log(
            np.exp(logits, out=logits).sum(axis=0)
        )
    return log_probs


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a sample is data rather than noise. The unigram term is in both and cancels."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(_NOISE)))


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique indices in ``rows`` and the summed gradient of each. Indices must be below ``num_rows``."""
    is_used = np.zeros(num_rows, dtype=bool)
    is_used[rows] = True
    unique_rows = np.flatnonzero(is_used)
    row_to_index = np.empty(num_rows, dtype=np.intp)
    row_to_index[unique_rows] = np.arange(len(unique_rows))
    sums = np.zeros((len(unique_rows), EMBEDDING_DIM), dtype=np.float32)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(row_to_index[rows], axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), gradients)
    return unique_rows, sums


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with each id's ``unigram`` probability, most likely first, and a weight ``table``.

    The table holds one learned vector per row: context embeddings for the ids and the start token, output vectors
    for the ids, output vectors for the classes, and a mixing matrix for each context position. The first component
    of a predicted vector is always 1, so the first component of an output vector acts as its bias.
    """

    unigram: np.ndarray
    class_of: np.ndarray
    table: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray) -> "LogBilinear":
        """Initialise a model that predicts ``unigram`` in every context."""
        vocab_size = len(unigram)
        # Frequent tokens get small classes, which makes them cheap to normalise.
        token_classes = (np.sqrt(np.arange(vocab_size)) // 2).astype(np.uint16)
        embeddings = np.random.default_rng(0).normal(
            scale=0.05, size=(vocab_size + 1, EMBEDDING_DIM)
        )
        outputs = np.zeros((vocab_size + int(token_classes[-1]) + 1, EMBEDDING_DIM))
        mixing_weights = np.tile(np.eye(EMBEDDING_DIM), (_CONTEXT_SIZE, 1)) / np.sqrt(
            _CONTEXT_SIZE
        )
        return cls(
            unigram,
            token_classes,
            np.vstack([embeddings, outputs, mixing_weights]).astype(np.float32),
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability. Texts are delimited by ``offsets`` and must be non-empty."""
        vocab_size = len(self.unigram)
        class_offsets = lengths_to_offsets(np.bincount(self.class_of))
        outputs = self.table[vocab_size + 1 : -_CONTEXT_SIZE * EMBEDDING_DIM].copy()
        outputs[:, 0] += np.log(
            np.concatenate([self.unigram, np.bincount(self.class_of, self.unigram)])
        )
        contexts = _build_contexts(ids, offsets, vocab_size)
        classes = self.class_of[ids]
        log_probs = np.empty(len(ids))
        positions_by_class = np.split(
            np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))[:-1]
        )
        for class_id, positions in enumerate(positions_by_class):
            _, predicted = self._predict(contexts.take(positions, axis=0))
            class_log_probs = _log_softmax_at(
                predicted, outputs[vocab_size:], classes[positions]
            )
            token_outputs = outputs[
                class_offsets[class_id] : class_offsets[class_id + 1]
            ]
            log_probs[positions] = class_log_probs + _log_softmax_at(
                predicted, token_outputs, ids[positions] - class_offsets[class_id]
            )
        return log_probs

    def trained(self, ids: np.ndarray, offsets: np.ndarray, seed: int) -> "LogBilinear":
        """Return a copy trained for one epoch with AdaGrad, using the unigram as the NCE noise distribution."""
        model = replace(self, table=self.table.copy())
        rng = np.random.default_rng(seed)
        vocab_size = len(self.unigram)
        groups = self._groups(ids, rng)
        contexts = _build_contexts(ids, offsets, vocab_size).take(groups, axis=0)
        targets = ids[groups].astype(np.int32)
        shared_rows = self._shared_rows(self.class_of[targets[:, 0]], rng)
        sum_sq_grads = np.full(len(self.table), _DAMPING, dtype=np.float32)
        for start in range(0, len(groups), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            model._learn(
                contexts[batch],
                vocab_size + 1 + targets[batch],
                shared_rows[batch],
                groups[batch] >= 0,
                sum_sq_grads,
            )
        return model

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings = self.table.take(contexts, axis=0).reshape(
            -1, _CONTEXT_SIZE * EMBEDDING_DIM
        )
        predicted = embeddings @ self.table[-_CONTEXT_SIZE * EMBEDDING_DIM :]
        predicted[:, 0] = 1
        return embeddings, predicted

    def _groups(self, ids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Split token positions into shuffled single-class groups, padding each class's last group with -1."""
        shuffled = rng.permutation(np.arange(len(ids), dtype=np.int32))
        classes = self.class_of[ids][shuffled]
        counts = np.bincount(classes)
        padded_offsets = lengths_to_offsets(-(counts // -_GROUP) * _GROUP)
        groups = np.full(padded_offsets[-1], -1, dtype=np.int32)
        groups[concat_ranges(padded_offsets[:-1], counts)] = shuffled[
            np.argsort(classes, kind="stable")
        ]
        return rng.permutation(groups.reshape(-1, _GROUP))

    def _shared_rows(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each group's output row indices: its class, noise classes, and noise tokens from its class."""
        vocab_size = len(self.unigram)
        cdf = np.cumsum(self.unigram)
        class_probs = np.bincount(self.class_of, self.unigram)
        token_draws, class_draws = rng.random((2, len(classes), _NOISE))
        cdf_values = (
            np.cumsum(class_probs)[classes, None]
            - token_draws * class_probs[classes, None]
        )
        in_class_noise, global_noise = np.minimum(
            np.searchsorted(cdf, [cdf_values, class_draws]), vocab_size - 1
        )
        class_rows = (
            np.column_stack([classes, self.class_of[global_noise]]).astype(np.int32)
            + 2 * vocab_size
            + 1
        )
        return np.hstack([class_rows, vocab_size + 1 + in_class_noise])

    def _learn(
        self, contexts, target_rows, shared_rows, valid_mask, sum_sq_grads
    ) -> None:
        """Run one NCE step on a batch of groups, raising target token and class scores and lowering noise scores."""
        embeddings, predicted = self._predict(contexts)
        predicted = predicted.reshape(-1, _GROUP, EMBEDDING_DIM)
        target_vectors = self.table.take(target_rows, axis=0)
        shared_vectors = self.table.take(shared_rows, axis=0)
        d_target = (
            (1 - _nce_posterior(np.einsum("ged,ged->ge", target_vectors, predicted)))
            * valid_mask
        )[..., None]
        d_shared = -_nce_posterior(shared_vectors @ predicted.swapaxes(1, 2))
        d_shared[:, 0] += 1
        d_shared *= valid_mask[:, None].astype(np.float32)
        d_predicted = (
            d_target * target_vectors + d_shared.swapaxes(1, 2) @ shared_vectors
        ).reshape(-1, EMBEDDING_DIM)
        d_predicted[:, 0] = 0

        mixing_rows = np.arange(
            len(self.table) - _CONTEXT_SIZE * EMBEDDING_DIM, len(self.table)
        )
        rows = np.concatenate([contexts, target_rows, shared_rows], axis=None)
        gradients = (
            d_predicted @ self.table[mixing_rows].T,
            d_target * predicted,
            d_shared @ predicted,
        )
        self._ascend(
            *_sum_gradients_by_row(
                rows, np.concatenate(gradients, axis=None), len(self.table)
            ),
            sum_sq_grads,
            _RATE
        )
        self._ascend(
            mixing_rows, embeddings.T @ d_predicted, sum_sq_grads, _MIXING_RATE
        )

    def _ascend(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        sum_sq_grads: np.ndarray,
        learning_rate: float,
    ) -> None:
        sum_sq_grads[rows] += np.einsum("rd,rd->r", gradient, gradient) / EMBEDDING_DIM
        gradient *= (learning_rate / np.sqrt(sum_sq_grads[rows]))[:, None]
        self.table[rows] = self.table.take(rows, axis=0) + gradient
