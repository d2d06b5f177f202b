"""Synthetic text and DataFrame helpers for tests, plus a reference word tokenizer."""

import random
import re
import string

import pandas as pd
from pyspark.sql import DataFrame

from foldwise.runtime import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at",
    "bucket",
    "class_id",
    "count",
    "digest",
    "hash",
    "item",
    "label",
    "line",
    "names",
    "original",
    "rank",
    "row",
    "score",
    "shard",
    "size",
    "slot",
    "start",
    "width",
    "words",
    "_key0",
)


def tokenise(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))


def generate_unique_words(num_words: int, seed) -> list[str]:
    """Generate random words that are unlikely to collide with those from any other seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdeéfghijklmnoöpqrstuvwxyz", k=rng.randint(5, 9)))
        for _ in range(num_words)
    ]


def apply_random_edits(words: list[str], num_edits: int, seed) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    rng, words = random.Random(str(seed)), list(words)
    for new_word in generate_unique_words(num_edits, ("edit", seed)):
        pos, (num_deleted, inserted) = rng.randrange(len(words)), rng.choice(
            [(1, [new_word]), (0, [new_word]), (1, [])]
        )
        words[pos : pos + num_deleted] = inserted
    return words


def levenshtein(left, right) -> int:
    costs = list(range(len(right) + 1))
    for row, left_item in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_item in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_item != right_item),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, rows, id_column: str = "doc_id") -> DataFrame:
    """Build a multi-partition DataFrame from ``(id, text or word list)`` rows and add conflicting columns."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, f"{id_column} bigint, text string"
        ).coalesce(3)
    )


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")
