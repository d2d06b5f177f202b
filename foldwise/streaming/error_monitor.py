"""Streaming monitor for each regression model's daily error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.expressions import distance, is_finite, squared_distance
from foldwise.operators.joins import skew_join
from foldwise.runtime import materialise, stage
from foldwise.sources.outputs import KeyedTable, Output
from foldwise.sources.tables import (
    PREDICTIONS,
    TARGETS,
    TARGETS_ONLY,
    read_table,
    get_valid_samples,
)
from foldwise.streaming.launch import deduplicate_stream, start_query
from foldwise.streaming.replay import read_table_stream

DAILY_KEYS = ["model_id", "day"]
SUM_EXPRESSIONS = {
    "n": "1",
    "distance": distance(TARGETS, PREDICTIONS),
    "squared": squared_distance(TARGETS, PREDICTIONS),
}


def _get_daily_sums_table(output: Output) -> KeyedTable:
    schema = "model_id bigint, day date, n bigint, distance double, squared double, batch bigint"
    return KeyedTable(
        output.child("daily_sums"),
        schema,
        DAILY_KEYS,
        revision="batch",
        bucket="unix_date(day) div 7",
    )


def start_error_monitor(
    predictions: DataFrame, targets: DataFrame, output: Output, **trigger
) -> StreamingQuery:
    """Start a query that aggregates new predictions and upserts the error sums per model and day.

    No watermark is set, so late predictions always count towards the day they were scored.
    ``targets`` is a static table with one row per sample. Each daily row stores the ID of the last
    batch applied to it, which makes replaying a batch after a restart idempotent.
    """
    table = _get_daily_sums_table(output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every partition must be fully consumed, or its deduplication state store would not be committed.
        staged_df = stage(
            batch_df.selectExpr(
                "model_id", "sample_id", *PREDICTIONS, "date(scored_at) AS day"
            )
        )
        sum_exprs = (
            F.expr(f"sum({term}) AS new_{name}")
            for name, term in SUM_EXPRESSIONS.items()
        )
        batch_sums_df = materialise(
            skew_join(staged_df, targets, ["sample_id"])
            .groupBy(*DAILY_KEYS)
            .agg(*sum_exprs)
        )
        pending_df = batch_sums_df.join(
            table.read_around(batch_sums_df), DAILY_KEYS, "left"
        ).filter(f"batch IS NULL OR batch < {batch_id}")
        total_exprs = (
            f"coalesce({name}, 0) + new_{name} AS {name}" for name in SUM_EXPRESSIONS
        )
        table.put(
            pending_df.selectExpr(*DAILY_KEYS, *total_exprs, f"{batch_id}L AS batch")
        )

    valid_predictions = deduplicate_stream(
        predictions.filter(f"stage <> 'blind' AND {is_finite(*PREDICTIONS)}"),
        "prediction_id",
    )
    return start_query(
        valid_predictions.writeStream.foreachBatch(upsert_batch), output, **trigger
    )


def read_daily_errors(output: Output) -> DataFrame:
    """Return each model's daily and running error, computed from the stored sums."""
    running_window = "OVER (PARTITION BY model_id ORDER BY day)"
    return (
        _get_daily_sums_table(output)
        .read()
        .selectExpr(
            *DAILY_KEYS,
            "n",
            "distance / n AS mee",
            f"squared / n / {len(TARGETS)} AS mse",
            f"sum(distance) {running_window} / sum(n) {running_window} AS running_mee",
        )
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's daily and running error from the prediction stream, handling late and duplicate rows."""
    location = Output(spark, output)
    targets = materialise(
        get_valid_samples(read_table(spark, data_dir, "labelled_samples"), TARGETS_ONLY)
    )
    predictions = read_table_stream(data_dir, "regression_predictions", location)
    start_error_monitor(predictions, targets, location).awaitTermination()
    return read_daily_errors(location)
