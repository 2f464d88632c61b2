"""A convolutional text classifier in NumPy (Kim, 2014).

A word's vector is the sum of hashed embeddings of the word and of a few of its prefixes, so unseen
inflections resemble seen ones. Filters of several widths are convolved over the whole text, and
their activations are max-pooled and passed to a logistic output layer.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sendtally.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    slice_batches,
    concat_ranges,
    split_words,
)

_STEM_LENGTHS = (3, 4, 6)

# Activations are computed for this many positions at a time, regardless of text length.
_STRIDE = 8192

# A feature's initial log-count ratio is smoothed with a prior equivalent to this many documents.
# Its first occurrences are discounted so the model cannot memorise training texts by their rare words.
_PRIOR_DOCUMENTS = 100.0
_DISCOUNT = 2


@dataclass(frozen=True)
class CnnConfig:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 12
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.01
    weight_decay: float = 0.02
    label_smoothing: float = 0.02
    word_dropout: float = 0.25
    seed: int = 0


class Texts(NamedTuple):
    """Tokenized texts: ``words`` indexes rows of embedding ``buckets``; ``bounds`` holds text offsets."""

    words: np.ndarray
    bounds: np.ndarray
    buckets: np.ndarray

    @classmethod
    def parse(cls, texts: pa.Array, n_buckets: int) -> "Texts":
        """Tokenize texts into lowercase alphanumeric words and hash them into embedding buckets."""
        raw_tokens, offsets = split_words(texts)
        cleaned = pc.replace_substring_regex(
            raw_tokens.dictionary, r"[^\pL\pM\pN]+", " "
        )
        parts, part_offsets = split_words(cleaned)
        token_indices = raw_tokens.indices.to_numpy()
        counts = np.diff(part_offsets)[token_indices]
        words = parts.indices.to_numpy()[
            concat_ranges(part_offsets[token_indices], counts)
        ]
        features = [hash_strings(parts.dictionary)]
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                parts.dictionary, 0, length
            ).dictionary_encode()
            features.append(
                (hash_strings(stems.dictionary) >> length)[stems.indices.to_numpy()]
            )
        buckets = (np.stack(features, axis=1) % n_buckets).astype(np.int32)
        return cls(words, lengths_to_offsets(counts)[offsets], buckets)

    @classmethod
    def parse_many(cls, texts: pa.Array, n_buckets: int) -> "Texts":
        """Run ``parse`` one slice at a time, since it uses many times the memory of its input."""
        slices = slice_batches([pa.record_batch({"text": texts})])
        parts = [cls.parse(part["text"], n_buckets) for part in slices]
        vocab_offsets = lengths_to_offsets(
            [len(part.buckets) for part in parts]
        ).tolist()
        return cls(
            np.concatenate(
                [part.words + offset for part, offset in zip(parts, vocab_offsets)]
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(part.bounds) for part in parts])
            ),
            np.concatenate([part.buckets for part in parts]),
        )


class TextCnn:
    """A binary CNN text classifier. An untrained model scores every text 0.5."""

    def __init__(self, config: CnnConfig):
        self.shape = config
        self._span = max(config.widths)
        widths = np.repeat(config.widths, config.filters)
        # All filters share one matrix; narrower filters are masked to zero beyond their width.
        self._reach = np.arange(self._span).repeat(config.dimensions) < widths[:, None]
        rng = np.random.default_rng(config.seed)
        self.embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        self.kernels = (rng.normal(0, 0.3, self._reach.shape) * self._reach).astype(
            np.float32
        )
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros(len(widths), np.float32)
        self.intercept = np.zeros(1, np.float32)

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, config: CnnConfig) -> "TextCnn":
        """Train on class-balanced batches. Return an untrained model if either class is missing."""
        model = cls(config)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return model
        sample = Texts.parse_many(texts, config.buckets)
        model.embeddings[:, 0] = _log_count_ratios(sample, labels, config.buckets)
        optimizer = _AdamOptimizer(
            [model.kernels, model.biases, model.weights, model.intercept]
        )
        # Label smoothing keeps gradients from vanishing, so the decision boundary stays between classes.
        targets = np.abs(labels - config.label_smoothing)
        rng = np.random.default_rng(config.seed)
        for step in range(config.steps):
            batch_indices = np.concatenate(
                [rng.choice(c, config.batch_size // 2) for c in class_indices]
            )
            lengths = np.diff(sample.bounds)[batch_indices]
            words = sample.words[concat_ranges(sample.bounds[batch_indices], lengths)]
            keep_mask = rng.random(len(words)) >= config.word_dropout
            dense_grads, rows, word_grads = model.gradients(
                sample.buckets[words],
                keep_mask,
                lengths_to_offsets(lengths),
                targets[batch_indices],
            )
            dense_grads[0] += config.weight_decay * model.kernels
            dense_grads[2] += config.weight_decay * model.weights
            lr_decay = 1 - step / config.steps
            optimizer.step(dense_grads, config.learning_rate * lr_decay)
            np.subtract.at(
                model.embeddings,
                rows,
                config.embedding_rate * lr_decay * word_grads[:, None],
            )
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of class 1 for each text."""
        words, offsets, buckets = Texts.parse(texts, self.shape.buckets)
        vectors = np.pad(self._embed(buckets), ((0, 1), (0, 0)))
        padded_words, starts = self._lay_out(words, offsets, len(buckets))
        max_activations = np.full((len(self.biases), len(texts)), -np.inf, np.float32)
        for start in range(0, starts[-1], _STRIDE):
            end = min(start + _STRIDE, starts[-1])
            activations = (
                self.kernels @ self._windows(vectors, padded_words, start, end).T
            )
            low = np.searchsorted(starts, start, "right") - 1
            high = np.searchsorted(starts, end)
            pooled = np.maximum.reduceat(
                activations, (starts[low:high] - start).clip(0), axis=1
            )
            max_activations[:, low:high] = np.maximum(
                max_activations[:, low:high], pooled
            )
        return self._output(max_activations.T)[1]

    def gradients(
        self,
        buckets: np.ndarray,
        keep_mask: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the summed log loss over texts whose words are rows of ``buckets``.

        Returns the kernel, bias, weight and intercept gradients; the buckets of the words selected
        by max pooling, the only ones to receive a gradient; and the gradients of their vectors.
        """
        vectors = np.pad(self._embed(buckets) * keep_mask[:, None], ((0, 1), (0, 0)))
        padded_words, starts = self._lay_out(
            np.arange(len(buckets)), offsets, len(buckets)
        )
        windows = self._windows(vectors, padded_words, 0, starts[-1])
        activations = self.kernels @ windows.T
        max_indices = np.stack(
            [a + activations[:, a:b].argmax(axis=1) for a, b in zip(starts, starts[1:])]
        )
        pooled, scores = self._output(
            np.take_along_axis(activations.T, max_indices, axis=0)
        )

        errors = scores - labels
        pool_grads = errors[:, None] * self.weights * (pooled > 0)
        kernel_grads = (
            np.einsum("tf,tfw->fw", pool_grads, windows[max_indices]) * self._reach
        )
        dense_grads = [
            kernel_grads,
            pool_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]
        word_grads = (pool_grads[:, :, None] * self.kernels).reshape(
            -1, self.shape.dimensions
        )
        words = padded_words[max_indices[:, :, None] + np.arange(self._span)].ravel()
        is_active = np.append(keep_mask, False)[words]
        return (
            dense_grads,
            buckets[words[is_active]],
            word_grads[is_active].astype(np.float32),
        )

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in buckets.T)

    def _lay_out(
        self, words: np.ndarray, offsets: np.ndarray, pad_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad before each text so that no window spans two texts and an empty text has a window."""
        pad_positions = offsets.repeat(self._span)
        return np.insert(
            words, pad_positions, pad_index
        ), offsets + self._span * np.arange(len(offsets))

    def _windows(
        self, vectors: np.ndarray, words: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        word_windows = np.lib.stride_tricks.sliding_window_view(words, self._span)[
            start:end
        ]
        return vectors.take(word_windows, axis=0).reshape(end - start, -1)

    def _output(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.biases, 0).astype(np.float64)
        return pooled, (1 + np.tanh((pooled @ self.weights + self.intercept) / 2)) / 2


def _log_count_ratios(sample: Texts, labels: np.ndarray, n_buckets: int) -> np.ndarray:
    """Compute each bucket's log-count ratio of class 1 to class 0 (Wang and Manning, 2012).

    These initialise the embeddings, since max pooling only backpropagates to the most activated words.
    """
    counts = np.zeros((2, n_buckets), np.float32)
    for label, start, end in zip(labels, sample.bounds, sample.bounds[1:]):
        counts[label, sample.buckets[sample.words[start:end]]] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_counts = np.log1p(
        (counts - _DISCOUNT).clip(0) / (class_fractions * _PRIOR_DOCUMENTS)
    )
    return log_counts[1] - log_counts[0]


class _AdamOptimizer:
    """Adam optimizer that updates parameters in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [(param, *np.zeros((2, *param.shape))) for param in parameters]
        self._steps = 0

    def step(self, grads: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(self._state, grads):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
