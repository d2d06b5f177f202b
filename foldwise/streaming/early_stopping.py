"""Monitor streaming training logs to determine when each run triggers early stopping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise.operators.histories import early_stopping
from foldwise.operators.joins import skew_join
from foldwise.operators.trials import TRIAL_BUCKET
from foldwise.sources.outputs import KeyedTable, Output
from foldwise.streaming.launch import start_query
from foldwise.streaming.replay import read_table_stream

RUN_KEYS = ["trial_id", "fold"]
LOSS_SCHEMA = "trial_id bigint, fold bigint, epoch bigint, val_loss double"
STATUS_SCHEMA = (
    "trial_id bigint, fold bigint, stop_epoch bigint, best_epoch bigint, best_val_loss double, halvings bigint, "
    "batch bigint"
)


def _get_status_table(output: Output) -> KeyedTable:
    return KeyedTable(
        output.child("statuses"),
        STATUS_SCHEMA,
        RUN_KEYS,
        revision="batch",
        bucket=TRIAL_BUCKET,
    )


def start_early_stopping_monitor(
    epoch_log_df: DataFrame, output: Output, **trigger
) -> StreamingQuery:
    """Start a query that updates the ``statuses`` table for the runs in each micro-batch.

    A late-arriving epoch can invalidate a stop, so the full loss history is retained. It is stored in the ``losses``
    table because per-run streaming state would force a long run into a single task.
    """
    loss_table = KeyedTable(
        output.child("losses"),
        LOSS_SCHEMA,
        [*RUN_KEYS, "epoch"],
        revision="epoch",
        bucket=TRIAL_BUCKET,
    )

    def update_statuses(batch_df: DataFrame, batch_id: int) -> None:
        loss_table.put(batch_df.distinct())
        history_df = skew_join(
            loss_table.read_around(batch_df),
            batch_df.select(*RUN_KEYS).distinct(),
            RUN_KEYS,
            "left_semi",
        )
        _get_status_table(output).put(
            early_stopping(history_df, RUN_KEYS).selectExpr(
                "*", f"{batch_id}L AS batch"
            )
        )

    losses_df = epoch_log_df.filter("val_loss IS NOT NULL").select(
        *RUN_KEYS, "epoch", "val_loss"
    )
    return start_query(
        losses_df.writeStream.foreachBatch(update_statuses), output, **trigger
    )


def read_run_statuses(output: Output) -> DataFrame:
    """Read the current status of every run."""
    return _get_status_table(output).read().drop("batch")


def stream_early_stopping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the epoch log and return each run's stop epoch, best epoch and number of learning rate halvings."""
    location = Output(spark, output)
    start_early_stopping_monitor(
        read_table_stream(data_dir, "epoch_log", location), location
    ).awaitTermination()
    return read_run_statuses(location)
