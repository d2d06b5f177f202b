"""Plain Python reference implementations of the two text classifiers, scoring one raw text at a time."""

import itertools
import math
import re
import string

import numpy as np

from foldwise.llm.toxicity import BUCKETS
from foldwise.llm.words import HASH_BASE, MIX_ROUNDS
from tests.llm.texts import ASCII_LOWERCASE_TABLE, WORD_PATTERN, tokenise

CHARACTER_CLASS_PATTERNS = [
    r"[ \t\r\v\f]",
    r"[a-z]|[^\0-\x7f]",
    "[A-Z]",
    "[0-9]",
    "[.,]",
    "[!?]",
    r"['\"():;-]",
]


def bucket(subword: str) -> int:
    value = (
        sum(
            byte * pow(HASH_BASE, i, 2**64)
            for i, byte in enumerate(subword.encode(), start=2)
        )
        % 2**64
    )
    for shift, multiplier in MIX_ROUNDS:
        value = (value ^ value >> shift) * multiplier % 2**64
    return (value ^ value >> 31) % BUCKETS


def toxicity_score(model, text: str | None) -> float:
    subwords, embeddings = [], dict(zip(model.buckets, model.embeddings.astype(float)))
    for padded_word in (f"<{word}>" for word in tokenise(text)):
        subwords += [
            padded_word[i : i + size]
            for size in (3, 4, 5)
            for i in range(len(padded_word) - size + 1)
        ]
        subwords += [padded_word] * (len(padded_word) > 5)
    total = sum(
        (embeddings.get(bucket(subword), 0) for subword in subwords),
        np.zeros(model.weights.shape[1]),
    )
    logits = model.weights @ total / max(len(subwords), 1) + model.biases
    return math.exp(logits[1] - np.logaddexp(*logits))


def line_features(line: str) -> list[float]:
    char_counts = [
        len(re.findall(pattern, line)) for pattern in CHARACTER_CLASS_PATTERNS
    ]
    words = tokenise(line)
    n_words = max(len(tokenise(line)), 1)
    word_feature_counts = [
        sum(len(word.encode()) <= 3 for word in words),
        sum(
            line[word.start()] in string.ascii_uppercase
            for word in WORD_PATTERN.finditer(line.translate(ASCII_LOWERCASE_TABLE))
        ),
        sum(left == right for left, right in itertools.pairwise(words)),
        len(words) - len(set(words)),
        len(words) - len({tuple(words[i : i + 3]) for i in range(len(words))}),
    ]
    return [
        *(
            math.sqrt(count / len(line))
            for count in (*char_counts, len(line) - sum(char_counts))
        ),
        *(count / n_words for count in word_feature_counts),
        math.log(len(line)),
        math.log1p(len("".join(words).encode()) / n_words),
        line[-1] in ".,",
    ]


def quality_score(model, text: str | None) -> float:
    """Compute the quality score by enumerating all line labellings. Only feasible for texts with few lines."""
    if not (
        lines := [
            line for line in (text or "").split("\n") if line.strip(string.whitespace)
        ]
    ):
        return 0.0
    features = (np.array(list(map(line_features, lines))) - model.centre) / model.spread
    as_current, as_previous, as_next = (
        features @ model.parameters[:-5].reshape(-1, 3)
    ).T
    emissions = (
        as_current + [0, *as_previous[:-1]] + [*as_next[1:], 0] + model.parameters[-1]
    )
    labellings = np.array(list(itertools.product((0, 1), repeat=len(lines))))
    scores = labellings @ emissions + model.parameters[-5:-1][
        2 * labellings[:, :-1] + labellings[:, 1:]
    ].sum(axis=1)
    good_fractions = np.average(labellings, axis=1, weights=list(map(len, lines)))
    return np.average(good_fractions, weights=np.exp(scores - scores.max()))
