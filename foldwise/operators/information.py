"""Mutual information between numeric columns, estimated from k nearest neighbours or much cheaper joint histograms.

The k-NN method is the KSG estimator (Kraskov et al., 2004), with exact neighbour counts computed by ``kraskov``.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import number, quoted
from foldwise.operators.correlation import PairMoments
from foldwise.operators.encoding import QuantileCodes
from foldwise.operators.kraskov import ColumnPair, digamma, compute_digamma_sums
from foldwise.runtime import create_small_dataframe

MAX_BINS = 32


def mutual_information(
    frame: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    k: int = 3,
    block_rows: int = 1 << 17,
) -> DataFrame:
    """Compute the exact KSG estimate, in nats, for each input-target pair over the ``n`` rows where both are finite.

    Each cell is capped at roughly ``block_rows`` points or half of the rows, whichever is smaller.
    ``mi`` is null for ``k`` rows or fewer, and 0 if either column is constant.
    """
    columns = [*inputs, *targets]
    pairs = list(itertools.product(inputs, targets))
    moments, digamma_sums = PairMoments(frame, columns), {}
    if valid_pairs := [
        pair
        for pair in pairs
        if moments.count(*pair) > k and moments.deviations(*pair).all()
    ]:
        centres = {
            name: mean
            for pair in valid_pairs
            for name, mean in zip(pair, moments.means(*pair))
        }
        centred_exprs = (
            f"{quoted(name)} - {number(centres.get(name))}" for name in columns
        )
        centred = frame.selectExpr(f"array({', '.join(centred_exprs)}) AS values")
        column_pairs = [
            ColumnPair(list(map(columns.index, pair)), moments.deviations(*pair))
            for pair in valid_pairs
        ]
        digamma_sums = dict(
            zip(
                valid_pairs,
                compute_digamma_sums(
                    centred, len(columns), column_pairs, k, block_rows
                ),
                strict=True,
            )
        )

    def estimate(pair: tuple[str, str], n: int) -> float | None:
        if pair in digamma_sums:
            return max(0.0, float(digamma(n) + digamma(k)) - digamma_sums[pair] / n)
        return 0.0 if n > k else None

    rows = (
        (*pair, moments.count(*pair), estimate(pair, moments.count(*pair)))
        for pair in pairs
    )
    return create_small_dataframe(
        frame.sparkSession,
        rows,
        "input_name string, target string, n bigint, mi double",
    )


def compute_binned_mutual_information(
    frame: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    bins: int | None = None,
) -> DataFrame:
    """Compute mutual information, in nats, for each quantile-binned input-target pair, without Python workers.

    ``plug_in_mi`` is estimated from the joint histogram of the ``n`` rows where both columns are finite. It is biased
    upwards, so ``binned_mi`` applies a correction based on the number of non-empty cells (Miller, 1955). Both are null
    when there are no rows. Binning discards within-bin variation, so very strong dependencies score lower than with
    ``mutual_information``. ``bins`` defaults to the cube root of the row count, clamped between 2 and ``MAX_BINS``.
    """
    bins = bins or min(max(round(frame.count() ** (1 / 3)), 2), MAX_BINS)
    pairs = list(itertools.product(inputs, targets))
    columns = list(dict.fromkeys([*inputs, *targets]))
    binned = QuantileCodes.learn(frame, columns, bins).transform(frame)
    stack_args = ", ".join(
        f"{i}, {quoted(feature)}, {quoted(target)}"
        for i, (feature, target) in enumerate(pairs)
    )
    joint = (
        binned.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair", "a", "b")
        .count()
    )
    marginal_keys = {"n": "pair", "n_a": "pair, a", "n_b": "pair, b"}
    marginal_exprs = (
        f"sum(count) OVER (PARTITION BY {keys}) AS {name}"
        for name, keys in marginal_keys.items()
    )
    estimates = (
        joint.selectExpr("*", *marginal_exprs)
        .groupBy("pair", "n")
        .agg(
            F.expr("sum(count / n * ln(count / n_a * n / n_b)) AS plug_in_mi"),
            F.expr("count(*) - sum(count / n_a) - sum(count / n_b) + 1 AS freedom"),
        )
    )
    pair_rows = ((i, *pair) for i, pair in enumerate(pairs))
    pair_lookup = create_small_dataframe(
        frame.sparkSession, pair_rows, "pair int, input_name string, target string"
    )
    return pair_lookup.join(estimates, "pair", "left").selectExpr(
        "input_name",
        "target",
        "coalesce(n, 0) AS n",
        f"{bins} AS bins",
        "plug_in_mi",
        "plug_in_mi - least(freedom / (2 * n), plug_in_mi) AS binned_mi",
    )
