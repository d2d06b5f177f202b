"""Aggregate categorical samples into counts per pattern (a combination of attribute values).

A small ``CategoricalDomain`` has few patterns regardless of the number of samples. Counts per pattern and
label are sufficient statistics for a classifier, so the only steps that scale with the data are one partially
aggregated ``groupBy`` before fitting and one join after it. Models are fitted in parallel across problems and
hyperparameters, each on a table whose size is bounded by the domain.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_table
from foldwise.operators.splits import ExactSplit
from foldwise.roles import CategoricalDomain

MAX_PATTERNS = 4096


def require_small_domain(domain: CategoricalDomain) -> None:
    """Raise ``ValueError`` if the domain has too many patterns to process in a single task."""
    if domain.patterns > MAX_PATTERNS:
        raise ValueError(
            f"The domain has more than {MAX_PATTERNS} patterns; encode the cases as vectors instead."
        )


class PatternCounts(NamedTuple):
    """Sample counts for each split of one problem, indexed by ``[pattern, label]``."""

    fit: np.ndarray
    validation: np.ndarray
    test: np.ndarray

    @property
    def train(self) -> np.ndarray:
        return self.fit + self.validation


def accuracy(predicted: np.ndarray, counts: np.ndarray) -> float | None:
    """Return the count-weighted accuracy of per-pattern binary predictions, or None if there are no samples."""
    return (
        float(np.where(predicted, counts[:, 1], counts[:, 0]).sum() / counts.sum())
        if counts.any()
        else None
    )


def assign_splits(samples: DataFrame, validation_fraction: float = 0.0) -> DataFrame:
    """Return the training and test samples with ``part`` set to ``fit``, ``validation`` or ``test``.

    ``validation_fraction`` of the training samples in each problem and class is held out for validation.
    """
    if not validation_fraction:
        return samples.where("subset IN ('train', 'test')").selectExpr(
            "*", "if(subset = 'test', 'test', 'fit') AS part"
        )
    train_df = samples.where("subset = 'train'")
    test_df = samples.where("subset = 'test'")
    split_df = ExactSplit.per_stratum(
        train_df, "case_id", ["problem", "label"], validation_fraction
    ).assign(train_df)
    return split_df.selectExpr(*samples.columns, "split AS part").union(
        test_df.selectExpr("*", "'test'")
    )


def count_patterns(split_df: DataFrame) -> DataFrame:
    """Return the sample count ``n`` per problem, part, pattern and label."""
    return split_df.groupBy("problem", "part", "pattern", "label").agg(
        F.expr("count(*) AS n")
    )


def pack_problems(pattern_counts: DataFrame) -> DataFrame:
    """Aggregate to one row per problem, with pattern counts in ``cells``, training class totals and split sizes."""
    return pattern_counts.groupBy("problem").agg(
        F.expr("collect_list(struct(part, pattern, label, n)) AS cells"),
        *(
            F.expr(
                f"sum(if(part <> 'test' AND label = {label}, n, 0)) AS train_{label}"
            )
            for label in (0, 1)
        ),
        *(
            F.expr(f"sum(if(part = '{split}', n, 0)) AS {split}_cases")
            for split in ("validation", "test")
        ),
    )


def map_problems(
    problems: DataFrame,
    domain: CategoricalDomain,
    func: Callable[[dict, PatternCounts], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each packed row and its ``PatternCounts``, prepending ``problem`` to every output row."""
    require_small_domain(domain)
    output_schema = StructType.fromDDL(f"problem string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches):
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            counts = PatternCounts(*np.zeros((3, domain.patterns, 2), dtype=np.int64))
            for cell in row["cells"]:
                getattr(counts, cell["part"])[cell["pattern"], cell["label"]] = cell[
                    "n"
                ]
            yield from to_table(
                [(row["problem"], *result) for result in func(row, counts)],
                arrow_schema,
            ).to_batches()

    return problems.mapInArrow(process_batches, output_schema)
