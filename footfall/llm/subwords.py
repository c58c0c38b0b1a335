"""A NumPy text classifier that averages character n-gram embeddings and feeds the mean to a linear softmax layer.

See Joulin et al., "Bag of Tricks for Efficient Text Classification", and Bojanowski et al., "Enriching Word Vectors
with Subword Information", both 2017. A misspelled word shares most of its n-grams, and therefore their embeddings,
with the correct spelling.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    byte_class,
    to_python_list,
    segment_sums,
    splitmix64_mix,
)

BUCKET_BITS = 21
SHORTEST, LONGEST = 3, 7

_WORD_BYTE = byte_class({*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)})
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SubwordBags(NamedTuple):
    """A CSR matrix with one row per text: row offsets (`bounds`), `subwords` and relative frequencies (`shares`)."""

    bounds: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for full-batch Adam on the summed cross-entropy loss.

    `sparsity` is the group lasso penalty on the embeddings, and `decay` is the L2 penalty on the softmax weights.
    """

    dimensions: int = 8
    steps: int = 500
    rate: float = 0.02
    sparsity: float = 15.0
    decay: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A classifier with one row of `embeddings` per hash bucket in `vocabulary`. Other n-grams get the zero vector."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        bags = subword_bags(texts, self.vocabulary)
        mean_embeddings = segment_sums(
            bags.shares[:, None] * self.embeddings[bags.subwords], bags.bounds
        )
        return _softmax(mean_embeddings @ self.weights + self.bias)[:, 1].copy()


def subword_bags(texts: pa.Array, vocabulary: np.ndarray | None = None) -> SubwordBags:
    """Return the n-grams of each text's lowercased words as hash buckets, or as indices into `vocabulary` if given."""
    words = DictionaryEncodedWords.split(pc.utf8_lower(texts), _WORD_BYTE)
    n_words = len(words.distinct)
    word_ids, subwords = _hash_char_ngrams(to_python_list(words.distinct))
    ngrams_per_text = segment_sums(
        np.bincount(word_ids, minlength=n_words)[words.codes], words.bounds
    )
    if vocabulary is not None:
        bucket_to_index = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_index[vocabulary] = np.arange(len(vocabulary))
        subwords = bucket_to_index[subwords]
        word_ids = word_ids[subwords >= 0]
        subwords = subwords[subwords >= 0]
    subwords = subwords[np.argsort(word_ids, kind="stable")]
    ngrams_per_word = np.bincount(word_ids, minlength=n_words)

    # Aggregate word counts per text before expanding the words into n-grams.
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    word_keys, word_counts = np.unique(
        (text_idx << 32 | words.codes)[ngrams_per_word[words.codes] > 0],
        return_counts=True,
    )
    text_idx, word_idx = np.divmod(word_keys, 1 << 32)
    sizes = ngrams_per_word[word_idx]
    gather_idx = np.repeat(
        lengths_to_offsets(ngrams_per_word)[word_idx] - lengths_to_offsets(sizes)[:-1],
        sizes,
    ) + np.arange(sizes.sum())
    subword_keys, inverse_idx = np.unique(
        np.repeat(text_idx, sizes) << 32 | subwords[gather_idx], return_inverse=True
    )
    text_idx, subwords = np.divmod(subword_keys, 1 << 32)
    frequencies = (
        np.bincount(inverse_idx, np.repeat(word_counts, sizes))
        / ngrams_per_text[text_idx]
    )
    return SubwordBags(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), subwords, frequencies
    )


def train(
    bags: SubwordBags,
    labels: np.ndarray,
    vocabulary: np.ndarray,
    scales: np.ndarray,
    config: TrainingConfig,
) -> SubwordModel:
    """Train the embeddings and softmax layer jointly. `scales` holds the expected magnitude of each embedding."""
    # Append an empty class-0 example so that, with no training data, the model is well defined and predicts class 0.
    targets = np.eye(2)[np.append(labels, 0)]
    offsets = np.append(bags.bounds, bags.bounds[-1])
    text_idx = np.repeat(np.arange(len(targets)), np.diff(offsets))
    scales = scales / (np.median(bags.shares) if len(bags.shares) else 1.0)
    inputs = bags.shares * scales[bags.subwords]

    embeddings = np.zeros((len(vocabulary), config.dimensions))
    weights = np.random.default_rng(config.seed).normal(
        scale=config.dimensions**-0.5, size=(config.dimensions, 2)
    )
    bias = np.log(targets.sum(axis=0) + 0.5)
    optimizers = [_Adam(embeddings), _Adam(weights), _Adam(bias)]
    for step in range(config.steps):
        # The model is linear, so embeddings can be projected before they are averaged, which is much cheaper.
        logits = [
            segment_sums(inputs * subword_logits[bags.subwords], offsets)
            for subword_logits in (embeddings @ weights).T
        ]
        errors = _softmax(np.column_stack(logits) + bias) - targets
        subword_grads = np.outer(
            np.bincount(
                bags.subwords, inputs * errors[:, 1][text_idx], len(vocabulary)
            ),
            [-1, 1],
        )
        norms = np.sqrt((embeddings**2).sum(axis=1, keepdims=True) + 1e-4)
        gradients = [
            subword_grads @ weights.T + config.sparsity * embeddings / norms,
            embeddings.T @ subword_grads + config.decay * weights,
            errors.sum(axis=0),
        ]
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.descend(gradient, config.rate * (1 - step / config.steps))
    return SubwordModel(vocabulary, embeddings * scales[:, None], weights, bias)


class _Adam:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        grad_rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._values -= learning_rate * self._mean / (1 - 0.9**self._steps) / grad_rms


def _hash_char_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram, with each word padded as `<word>`."""
    padded = (b"<" + b"><".join(words) + b">").decode()
    chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_to_word = np.cumsum(chars == ord("<"), dtype=np.int32) - 1
    hashes, word_ids, buckets = chars, [], []
    for size in range(2, LONGEST + 1):
        hashes = hashes[:-1] * _MULTIPLIER + chars[size - 1 :]
        if size >= SHORTEST:
            within_word = char_to_word[: len(hashes)] == char_to_word[size - 1 :]
            word_ids.append(char_to_word[size - 1 :][within_word])
            buckets.append(
                (splitmix64_mix(hashes[within_word]) >> (64 - BUCKET_BITS)).astype(
                    np.int32
                )
            )
    return np.concatenate(word_ids), np.concatenate(buckets)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
