"""Incrementally refit a linear model on a stream of labelled measurements.

The state holds the moments of all rows seen so far, so the model after any micro-batch equals a batch fit on them.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.expressions import is_finite, schema_fragment
from foldwise.models.linear import RIDGE, LinearSetting, fit_linear
from foldwise.operators.moments import Moments, table_moments
from foldwise.roles import ColumnRoles
from foldwise.runtime import create_small_dataframe
from foldwise.sources.outputs import Output
from foldwise.sources.tables import MEASUREMENT_ROLES
from foldwise.streaming.launch import deduplicate_stream, start_query
from foldwise.streaming.replay import read_table_stream

STATE_SCHEMA = (
    "batch bigint, count bigint, mean array<double>, scatter array<array<double>>"
)


def _build_model_schema(roles: ColumnRoles) -> str:
    weight_fields = schema_fragment(f"w{i}" for i in range(1, len(roles.inputs) + 1))
    return (
        f"target string, n bigint, intercept double, {weight_fields}, train_mse double"
    )


def _build_model_table(
    spark: SparkSession, moments: Moments, roles: ColumnRoles, setting: LinearSetting
) -> DataFrame:
    models = fit_linear(moments, len(roles.inputs), [setting])
    model = models.affine()
    intercepts = model.offset - model.centre @ model.weights
    rows = zip(
        roles.targets,
        itertools.repeat(moments.count),
        intercepts,
        *model.weights,
        models.mse(moments)[:, 0],
    )
    return create_small_dataframe(spark, rows, _build_model_schema(roles))


def start_refitting(
    stream_df: DataFrame,
    roles: ColumnRoles,
    setting: LinearSetting,
    output: Output,
    **trigger,
) -> StreamingQuery:
    """Start a query that publishes the ``model`` and its ``state`` as a new ``models`` version per micro-batch."""
    spark = output.spark
    model_output = output.child("models")

    def refit_model(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be consumed, or the deduplication state store would not be committed.
        moments = table_moments(batch_df, roles.values)
        if current := model_output.current():
            last_batch_id, count, mean, scatter = current.read(
                "state", STATE_SCHEMA
            ).first()
            if last_batch_id >= batch_id:
                return
            moments = Moments.merged(
                [Moments(count, np.array(mean), np.array(scatter)), moments]
            )
        if moments:
            state_df = create_small_dataframe(
                spark,
                [(batch_id, moments.count, moments.mean, moments.scatter.tolist())],
                STATE_SCHEMA,
            )
            model_output.save_all(
                state=state_df, model=_build_model_table(spark, moments, roles, setting)
            )

    valid_df = deduplicate_stream(
        roles.select(stream_df).filter(is_finite(*roles.values)), roles.id
    )
    return start_query(
        valid_df.writeStream.foreachBatch(refit_model), output, **trigger
    )


def read_latest_model(output: Output, roles: ColumnRoles) -> DataFrame:
    """Read the latest published model: one row per target, with weights that apply to the raw inputs."""
    current = output.child("models").current()
    schema = _build_model_schema(roles)
    return (
        current.read("model", schema)
        if current
        else create_small_dataframe(output.spark, [], schema)
    )


def stream_ridge_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the labelled samples, publish a refitted ridge model after each micro-batch, and return the latest."""
    location = Output(spark, output)
    stream_df = read_table_stream(data_dir, "labelled_samples", location)
    start_refitting(stream_df, MEASUREMENT_ROLES, RIDGE, location).awaitTermination()
    return read_latest_model(location, MEASUREMENT_ROLES)
