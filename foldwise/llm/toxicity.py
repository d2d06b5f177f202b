"""A toxicity classifier on bags of subwords (Joulin, Grave, Bojanowski and Mikolov, 2017).

A text is represented by the mean embedding of its words and their character n-grams, and classified by a linear
softmax layer. Both are trained jointly. An unseen spelling shares most n-grams, and so embeddings, with a known one.

Abuse is often a few words in hundreds, so the rest of a text must contribute almost nothing to the mean. Training
therefore applies group-lasso shrinkage to each embedding, which drives those of harmless subwords to exactly zero.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from foldwise.functions.arrays import to_vector
from foldwise.llm.corpus import (
    fit_on_executor,
    sample_labelled_documents,
    text_scores,
    slice_texts,
)
from foldwise.llm.words import (
    Words,
    sizes_to_bounds,
    group_sums,
    group_indices,
    range_hashes,
    unpack_binary,
)
from foldwise.runtime import SEED

BUCKETS = 1 << 21
NGRAM_SIZES = (3, 4, 5)
# Minimum number of occurrences in the sample for a subword to get an embedding.
MIN_COUNT = 3
# Minimum number of training passes, regardless of sample size.
MIN_EPOCHS = 3


@dataclass(frozen=True)
class Bags:
    """Bags of subwords for a batch of texts, with each distinct word split only once.

    The ``words`` of text ``t`` start at ``word_bounds[t]``, and the ``subwords`` of word ``w`` start at ``bounds[w]``.
    """

    words: np.ndarray
    word_bounds: np.ndarray
    subwords: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Add boundary markers to each word and hash its n-grams, plus the whole word if longer than every n-gram."""
        words = Words.of(texts)
        _, first_idx, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        data, byte_bounds = unpack_binary(
            pc.binary_join_element_wise(b"<", words.spelled(first_idx), b">", b"")
        )
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_bounds = np.searchsorted(offsets, byte_bounds)
        word_idx = group_indices(char_bounds)
        stops = np.arange(len(word_idx))[:, None] + [*NGRAM_SIZES, len(word_idx) + 1]
        long_words = np.flatnonzero(np.diff(char_bounds) > max(NGRAM_SIZES))
        stops[char_bounds[long_words], -1] = char_bounds[long_words + 1]
        within_word = stops <= char_bounds[word_idx + 1, None]
        starts = np.nonzero(within_word)[0]
        subwords = (
            range_hashes(data, offsets[starts], offsets[stops[within_word]]) % BUCKETS
        ).astype(np.int32)
        bounds = np.searchsorted(starts, char_bounds)
        sizes = np.maximum(group_sums(np.diff(bounds)[inverse], words.bounds), 1)
        return cls(inverse.astype(np.int32), words.bounds, subwords, bounds, sizes)

    def renumbered(self, bucket_to_row: np.ndarray) -> "Bags":
        """Map subwords to embedding rows. Those mapped to -1 are dropped but still count in the mean's denominator."""
        in_vocab = bucket_to_row[self.subwords] >= 0
        return replace(
            self,
            subwords=bucket_to_row[self.subwords[in_vocab]],
            bounds=sizes_to_bounds(in_vocab)[self.bounds],
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the mean subword value for each text."""
        return (
            group_sums(
                group_sums(values[self.subwords], self.bounds)[self.words],
                self.word_bounds,
            )
            / self.sizes
        )

    def distribute(self, text_values: np.ndarray, vocab_size: int) -> np.ndarray:
        """Distribute each text's value evenly over its subwords. This is the transpose of ``average``."""
        per_word = np.bincount(
            self.words, np.repeat(text_values / self.sizes, np.diff(self.word_bounds))
        )
        return np.bincount(
            self.subwords, np.repeat(per_word, np.diff(self.bounds)), vocab_size
        )


def _map_buckets_to_rows(buckets: np.ndarray) -> np.ndarray:
    bucket_to_row = np.full(BUCKETS, -1, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    return bucket_to_row


def _toxic_probability(
    bags: Bags, embeddings: np.ndarray, weights: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Return P(toxic). A two-class softmax needs only the logit difference, which can be computed before averaging."""
    return 0.5 + 0.5 * np.tanh(
        (bags.average(embeddings @ (weights[1] - weights[0])) + biases[1] - biases[0])
        / 2
    )


def gradients(
    bags: Bags,
    labels: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
    biases: np.ndarray,
) -> tuple:
    """Return the gradients of the mean cross-entropy with respect to the embeddings, weights and biases."""
    errors = (_toxic_probability(bags, embeddings, weights, biases) - labels) / len(
        labels
    )
    signs = np.array([-1, 1])
    subword_errors = bags.distribute(errors, len(embeddings)).astype(embeddings.dtype)
    return (
        np.outer(subword_errors, weights[1] - weights[0]),
        np.outer(signs, subword_errors @ embeddings),
        signs * errors.sum(),
    )


class _RowwiseAdam:
    """Adam with one step size per row, so that group-lasso shrinkage can be applied to whole rows."""

    def __init__(self, values: np.ndarray, shrinkage: float = 0.0):
        self.rows = values.reshape(-1, values.shape[-1])
        self.shrinkage = shrinkage
        self.steps = 0
        self.mean, self.square = np.zeros_like(self.rows), np.zeros(
            len(self.rows), values.dtype
        )

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient, self.steps = gradient.reshape(self.rows.shape), self.steps + 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (np.einsum("ij,ij->i", gradient, gradient) - self.square)
        step_size = learning_rate / (
            np.sqrt(self.square / (1 - 0.99**self.steps)) + self.shrinkage + 1e-12
        )
        self.rows -= (step_size / (1 - 0.9**self.steps))[:, None] * self.mean
        norms = np.sqrt(np.einsum("ij,ij->i", self.rows, self.rows))
        self.rows *= (
            np.maximum(norms - step_size * self.shrinkage, 0) / np.maximum(norms, 1e-12)
        )[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """Holds the softmax layer and the ``embeddings`` of the hashed subwords in ``buckets``. Other embeddings are zero.

    A score depends only on the text, which is never truncated. A null or empty text has a zero mean and is scored by
    the biases alone. Without labelled rows every score is 0.5. Rows are scored independently, regardless of id, so
    duplicates get the same score and an empty table yields no scores. Other columns are ignored, whatever their names.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 8192,
        max_bytes: int = 32 << 20,
        **settings
    ) -> "ToxicityModel":
        """Train on ``labels`` (``doc_id``, ``label``), using a sample capped at ``max_documents`` and ``max_bytes``."""
        sample = sample_labelled_documents(documents, labels, max_documents, max_bytes)
        return cls(**fit_on_executor(sample, partial(cls.fit_sample, **settings)))

    @classmethod
    def fit_sample(
        cls,
        sample: pa.RecordBatch,
        dim: int = 8,
        steps: int = 250,
        learning_rate: float = 2.0,
        shrinkage: float = 1e-5,
    ) -> "ToxicityModel":
        """Train for at least ``steps`` steps on batches of about 1 MB of text, decaying the learning rate to zero."""
        chunks = (sample[rows] for rows in slice_texts(sample["text"]))
        batches = [
            (Bags.of(chunk["text"]), to_vector(chunk, "label")) for chunk in chunks
        ]
        counts = sum(
            (bags.distribute(bags.sizes, BUCKETS) for bags, _ in batches),
            np.zeros(BUCKETS),
        )
        buckets = np.flatnonzero(counts >= MIN_COUNT)
        bucket_to_row = _map_buckets_to_rows(buckets)
        rng = np.random.default_rng(SEED)
        for i, (bags, labels) in enumerate(batches):
            batches[i] = bags.renumbered(bucket_to_row), labels
        embeddings = rng.normal(0, 0.01, (len(buckets), dim)).astype(np.float32)
        weights = rng.normal(0, 1, (2, dim)).astype(np.float32)
        biases = np.zeros(2, np.float32)
        optimisers = (
            _RowwiseAdam(embeddings, shrinkage),
            _RowwiseAdam(weights),
            _RowwiseAdam(biases),
        )
        steps = max(steps, MIN_EPOCHS * len(batches))
        for step, (bags, labels) in enumerate(islice(cycle(batches), steps)):
            for optimiser, gradient in zip(
                optimisers, gradients(bags, labels, embeddings, weights, biases)
            ):
                optimiser.step(gradient, learning_rate * (1 - step / steps))
        is_nonzero = embeddings.any(axis=1)
        return cls(buckets[is_nonzero], embeddings[is_nonzero], weights, biases)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        bags = Bags.of(texts).renumbered(_map_buckets_to_rows(self.buckets))
        return _toxic_probability(bags, self.embeddings, self.weights, self.biases)

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability that each text is toxic."""
        return text_scores(text, self.score_texts)
