"""Document quality scoring with a linear-chain conditional random field (CRF; Lafferty, McCallum and Pereira, 2001).

Each line is labelled good or bad. Its emission score depends on its own features and those of the previous and next
lines, and transition weights model the dependence between adjacent labels. A document's score is the length-weighted
mean of its lines' marginal probabilities of being good, computed with the forward-backward algorithm.

Only document-level labels are available. During training, a document's longest lines, which hold most of its text, are
clamped to its label and the rest are marginalised out, since a bad document may have a good heading and a good one an
occasional bad line. Each training chain concatenates two documents so that the model sees label changes.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from foldwise.functions.arrays import to_vector
from foldwise.functions.quasi_newton import QuasiNewton
from foldwise.llm.corpus import (
    fit_on_executor,
    sample_labelled_documents,
    map_texts,
    text_scores,
    slice_texts,
)
from foldwise.llm.line_features import LineFeatures, extract_line_features
from foldwise.llm.words import sizes_to_bounds, group_sums, group_indices

log = logging.getLogger(__name__)

FIXED_LABEL_FRACTION = 0.75
# Log odds large enough to clamp a line to its fixed label.
CLAMP_LOG_ODDS = 1e3
MAX_STEPS, TOLERANCE = 500, 1e-3


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each line's log odds of being good, given its chain up to that line. Vectorised across chains."""
    longest_first = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[longest_first]
    lengths = np.diff(bounds)[longest_first]
    log_odds = emissions.astype(float)
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0))).tolist(), 1
    ):
        lines = starts[:num_active] + step
        prev = log_odds[lines - 1]
        log_odds[lines] += np.logaddexp(
            bad_to_good, prev + good_to_good
        ) - np.logaddexp(bad_to_bad, prev + good_to_bad)
    return log_odds


def _non_final_lines(bounds: np.ndarray) -> np.ndarray:
    """Return the indices of all lines except the last of each chain."""
    return np.flatnonzero(np.diff(group_indices(bounds)) == 0)


@dataclass(frozen=True)
class Posterior:
    """Forward-backward posterior over line labels. ``evidence`` is each line's emission score for the good label."""

    evidence: np.ndarray
    transitions: np.ndarray
    bounds: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def of(
        cls, emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
    ) -> "Posterior":
        backward = _forward_pass(
            emissions[::-1], transitions.T, bounds[-1] - bounds[::-1]
        )[::-1]
        return cls(
            emissions,
            transitions,
            bounds,
            _forward_pass(emissions, transitions, bounds),
            backward,
        )

    def marginals(self) -> np.ndarray:
        return _sigmoid(self.forward + self.backward - self.evidence)

    def log_partition(self) -> float:
        non_final, (bad_to_bad, good_to_bad) = (
            _non_final_lines(self.bounds),
            self.transitions[:, 0],
        )
        final_terms = np.logaddexp(0, np.delete(self.forward, non_final))
        return (
            np.logaddexp(bad_to_bad, self.forward[non_final] + good_to_bad).sum()
            + final_terms.sum()
        )

    def transition_counts(self) -> np.ndarray:
        """Return the expected count of each label transition."""
        non_final = _non_final_lines(self.bounds)
        next_good_prob = self.marginals()[non_final + 1]
        next_probs = np.column_stack([1 - next_good_prob, next_good_prob])
        from_good = next_probs * _sigmoid(
            self.forward[non_final, None] + self.transitions[1] - self.transitions[0]
        )
        return np.stack([(next_probs - from_good).sum(axis=0), from_good.sum(axis=0)])


def _emission_scores(
    features: np.ndarray, bounds: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Compute emission scores. The columns of ``weights`` apply to the current, previous and next line's features."""
    current, as_previous, as_next = (features @ weights).T
    emissions = current + bias
    non_final = _non_final_lines(bounds)
    emissions[non_final + 1] += as_previous[non_final]
    emissions[non_final] += as_next[non_final + 1]
    return emissions


def _unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    return (
        parameters[:-5].reshape(-1, 3),
        parameters[-5:-1].reshape(2, 2),
        parameters[-1],
    )


def loss_and_gradient(
    parameters: np.ndarray,
    features: np.ndarray,
    bounds: np.ndarray,
    fixed_labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of ``fixed_labels`` (1 = good, -1 = bad, 0 = unknown) and its gradient."""
    weights, transitions, bias = _unpack_parameters(parameters)
    emissions = _emission_scores(features, bounds, weights, bias)
    non_final = _non_final_lines(bounds)
    free, clamped = (
        Posterior.of(emissions + offset, transitions, bounds)
        for offset in (0, CLAMP_LOG_ODDS * fixed_labels)
    )
    residuals = np.zeros((len(features), 3))
    residuals[:, 0] = free.marginals() - clamped.marginals()
    residuals[non_final, 1], residuals[non_final + 1, 2] = (
        residuals[non_final + 1, 0],
        residuals[non_final, 0],
    )
    gradients = (
        features.T @ residuals,
        free.transition_counts() - clamped.transition_counts(),
        residuals[:, 0].sum(),
    )
    loss = (
        free.log_partition()
        - clamped.log_partition()
        + CLAMP_LOG_ODDS * np.count_nonzero(fixed_labels > 0)
    )
    return loss, np.concatenate([np.ravel(gradient) for gradient in gradients])


def _fixed_labels(
    line_lengths: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    doc_idx = group_indices(bounds)
    longest_first = np.lexsort((-line_lengths, doc_idx))
    cumulative = sizes_to_bounds(line_lengths[longest_first])
    preceding_fraction = (cumulative[:-1] - cumulative[bounds[doc_idx]]) / np.diff(
        cumulative[bounds]
    )[doc_idx]
    fixed_labels = np.zeros(len(line_lengths))
    fixed_labels[longest_first] = (preceding_fraction < FIXED_LABEL_FRACTION) * (
        2 * labels[doc_idx] - 1
    )
    return fixed_labels


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF quality model. Scores depend only on the text, which is never truncated.

    Blank lines are not labelled, and null, empty or blank texts score 0. If the training data lacks either label, the
    model is not ``trained`` and scores all other texts 0.5. Rows are scored independently of each other and of their
    ids, so duplicates get the same score and empty input produces no scores. Other columns are never read, regardless
    of their names.
    """

    centre: np.ndarray
    spread: np.ndarray
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 4096,
        max_bytes: int = 16 << 20,
        penalty: float = 0.3,
    ) -> "QualityModel":
        """Fit to ``labels`` (``doc_id``, ``label``) on a sample capped by ``max_documents`` and ``max_bytes``."""
        sample = sample_labelled_documents(documents, labels, max_documents, max_bytes)
        return cls(**fit_on_executor(sample, partial(cls.fit_sample, penalty=penalty)))

    @classmethod
    def fit_sample(cls, sample: pa.RecordBatch, penalty: float) -> "QualityModel":
        """Maximise the likelihood with an L2 ``penalty``, ten times stronger for context and transition weights."""
        batches = [
            extract_line_features(sample["text"][rows])
            for rows in [slice(0), *slice_texts(sample["text"])]
        ]
        features, line_lengths = (
            np.concatenate([batch[field] for batch in batches]) for field in range(2)
        )
        line_counts = np.concatenate([np.diff(batch.bounds) for batch in batches])
        labels = to_vector(sample, "label")
        num_features = features.shape[1]
        bounds = sizes_to_bounds(line_counts)
        if len(set(labels[line_counts > 0])) < 2:
            return cls(
                np.zeros(num_features),
                np.ones(num_features),
                np.zeros(3 * num_features + 5),
            )
        mean = features.mean(axis=0, dtype=float)
        std = np.maximum(features.std(axis=0, dtype=float), 0.05)
        training_data = (features - mean) / std, np.append(bounds[:-1:2], bounds[-1])
        fixed_labels = _fixed_labels(line_lengths, bounds, labels)
        penalties = penalty * np.concatenate(
            [np.tile([1, 10, 10], num_features), np.full(4, 10), [1]]
        )
        solver = QuasiNewton(
            np.zeros(len(penalties)), curvature=float(len(features)), memory=30
        )
        for _ in range(MAX_STEPS):
            loss, gradient = loss_and_gradient(
                solver.trial, *training_data, fixed_labels
            )
            solver.tell(
                loss + penalties @ solver.trial**2 / 2,
                gradient + penalties * solver.trial,
            )
            if solver.expected_gain <= TOLERANCE * solver.value:
                break
        else:
            log.warning("The quality model had not converged after %d steps", MAX_STEPS)
        return cls(mean, std, solver.best)

    @property
    def trained(self) -> bool:
        return bool(self.parameters.any())

    def line_marginals(self, lines: LineFeatures) -> np.ndarray:
        weights, transitions, bias = _unpack_parameters(self.parameters)
        emissions = _emission_scores(
            (lines.features - self.centre) / self.spread, lines.bounds, weights, bias
        )
        return Posterior.of(emissions, transitions, lines.bounds).marginals()

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        lines = extract_line_features(texts)
        expected_good_chars = group_sums(
            self.line_marginals(lines) * lines.characters, lines.bounds
        )
        return expected_good_chars / np.maximum(
            group_sums(lines.characters, lines.bounds), 1
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the expected fraction of each text's characters that are in good lines."""
        return text_scores(text, self.score_texts)

    def label_lines(self, documents: DataFrame) -> DataFrame:
        """Return each line's ``doc_id``, zero-based ``line``, ``characters``, ``probability`` and ``good`` label."""

        def label_batch(batch):
            lines = extract_line_features(batch["text"])
            probs = self.line_marginals(lines)
            return (
                batch["doc_id"].take(group_indices(lines.bounds)),
                lines.numbers,
                lines.characters,
                probs,
                probs >= 0.5,
            )

        schema = "doc_id bigint, line bigint, characters bigint, probability double, good boolean"
        return map_texts(documents.select("doc_id", "text"), label_batch, schema)
