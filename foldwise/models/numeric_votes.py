"""Binary nearest-neighbour classifiers using Euclidean distance on standardised numeric features.

A single exact k-NN join at the largest k covers every weighting and every smaller k, using cumulative sums over each
query's neighbours. A single exact radius join covers all radii.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import number, quoted, text
from foldwise.operators.moments import table_moments
from foldwise.operators.neighbours import NeighbourJoin, as_vectors
from foldwise.operators.radius_join import RadiusJoin
from foldwise.roles import ColumnRoles
from foldwise.runtime import stage

VALIDITY_NEIGHBOURS = 3
# Vote totals that differ by no more than this are treated as a tie.
VOTE_TIE_TOLERANCE = 1e-9

QUERY_WINDOW = "OVER (PARTITION BY id)"
# SQL expression for a neighbour's vote weight under each k-NN method.
WEIGHT_EXPRESSIONS = {
    "plain": "1D",
    "weighted": f"if(min(distance) {QUERY_WINDOW} = 0, double(distance = 0), try_divide(1D, distance))",
    "modified": "neighbour_validity / (distance + 1e-5)",
}
METHODS = (*WEIGHT_EXPRESSIONS, "radius")


class VoteSetting(NamedTuple):
    """A voting method from ``METHODS`` and its k or radius."""

    method: str
    parameter: float


class NeighbourClassifier:
    """Classifies rows by a vote among their neighbours in ``train_df``.

    ``train_df`` must be materialised and have unique integer ids, finite inputs and a 0/1 ``label``.
    Distance ties go to the smaller id. A tied vote predicts label 0, or the nearest row's label under ``modified``.
    If no row lies within a radius, all training rows vote. ``join_options`` are passed to ``NeighbourJoin``.
    """

    def __init__(self, train_df: DataFrame, roles: ColumnRoles, **join_options):
        if not (moments := table_moments(train_df, [*roles.inputs, "label"])):
            raise ValueError("There are no rows to fit.")
        self.roles = roles
        self.scale = moments.deviation[:-1]
        self._join_options = join_options
        self._count = moments.count
        self._ones = round(moments.count * moments.mean[-1])
        self._points = as_vectors(train_df, roles.id, roles.inputs, "label")

    @cached_property
    def validity(self) -> DataFrame:
        """The training vectors, each with the fraction of its three nearest neighbours that share its label."""
        pairs_df = NeighbourJoin(
            VALIDITY_NEIGHBOURS, self.scale, **self._join_options
        ).within(self._points)
        validity_col = F.expr(
            f"count_if(label = neighbour_label) / {VALIDITY_NEIGHBOURS} AS validity"
        )
        return stage(
            self._points.join(
                pairs_df.groupBy("id").agg(validity_col), "id", "left"
            ).fillna({"validity": 0.0})
        )

    def score(
        self,
        df: DataFrame,
        settings: Sequence[VoteSetting],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per id and setting, with ``passthrough_cols`` and the number of voting ``neighbours``.

        ``score`` is the fraction of votes for label 1, or null if the votes sum to 0. ``predicted`` is the winning label.
        """
        if unknown := {setting.method for setting in settings} - set(METHODS):
            raise ValueError(f"Unknown methods of voting: {', '.join(sorted(unknown))}")
        passthrough_expr = f"struct({', '.join(map(quoted, [self.roles.id, *passthrough_cols]))}) AS own"
        queries_df = as_vectors(df, self.roles.id, self.roles.inputs, passthrough_expr)
        vote_dfs = []
        if knn_settings := [
            setting
            for setting in dict.fromkeys(settings)
            if setting.method in WEIGHT_EXPRESSIONS
        ]:
            vote_dfs.append(self._nearest_votes(queries_df, knn_settings))
        if radii := [
            setting.parameter for setting in settings if setting.method == "radius"
        ]:
            vote_dfs.append(self._radius_votes(queries_df, radii))
        return reduce(DataFrame.unionByName, vote_dfs).selectExpr(
            "own.*",
            "method",
            "parameter",
            "neighbours",
            "try_divide(votes_1, votes_0 + votes_1) AS score",
            f"if(abs(votes_1 - votes_0) <= {VOTE_TIE_TOLERANCE}, if_tied, int(votes_1 > votes_0)) AS predicted",
        )

    def _nearest_votes(
        self, queries_df: DataFrame, settings: Sequence[VoteSetting]
    ) -> DataFrame:
        methods = list(dict.fromkeys(setting.method for setting in settings))
        join = NeighbourJoin(
            int(max(setting.parameter for setting in settings)),
            self.scale,
            **self._join_options,
        )
        pairs_df = join.between(
            queries_df, self.validity if "modified" in methods else self._points
        ).selectExpr(
            "*",
            *(f"{WEIGHT_EXPRESSIONS[method]} AS {method}" for method in methods),
            f"max(place) {QUERY_WINDOW} AS found",
            f"min_by(neighbour_label, place) {QUERY_WINDOW} AS nearest_label",
        )
        cumulative_window = "OVER (PARTITION BY id ORDER BY place)"
        cumulative_df = pairs_df.selectExpr(
            "*",
            *(
                f"sum(if(neighbour_label = {label}, {method}, 0)) {cumulative_window} AS {method}_{label}"
                for method in methods
                for label in (0, 1)
            ),
        )
        stack_args = ", ".join(
            f"{text(method)}, {number(k)}, {method}_0, {method}_1"
            for method, k in settings
        )
        stacked_df = cumulative_df.selectExpr(
            "*",
            f"stack({len(settings)}, {stack_args}) AS (method, parameter, votes_0, votes_1)",
        )
        return stacked_df.filter("place = least(parameter, found)").selectExpr(
            *(
                "own",
                "method",
                "parameter",
                "bigint(place) AS neighbours",
                "votes_0",
                "votes_1",
            ),
            "if(method = 'modified', nearest_label, 0) AS if_tied",
        )

    def _radius_votes(self, queries_df: DataFrame, radii: Sequence[float]) -> DataFrame:
        return (
            RadiusJoin(radii, self.scale, recall=1)
            .count(queries_df, self._points, ["label"])
            .selectExpr(
                *(
                    "own",
                    "'radius' AS method",
                    "radius AS parameter",
                    "neighbours",
                    "0 AS if_tied",
                ),
                f"if(neighbours = 0, {self._count - self._ones}, neighbours - neighbour_label) AS votes_0",
                f"if(neighbours = 0, {self._ones}, neighbour_label) AS votes_1",
            )
        )
