"""Score streaming measurements with a pre-trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.expressions import (
    is_finite,
    join_column_names,
    quoted,
    schema_fragment,
)
from foldwise.models.linear import RIDGE, fit_table
from foldwise.operators.features import AffineMap
from foldwise.roles import ColumnRoles
from foldwise.sources.outputs import Output
from foldwise.sources.tables import MEASUREMENT_ROLES, PREDICTIONS, read_valid_samples
from foldwise.streaming.launch import deduplicate_stream, start_query
from foldwise.streaming.replay import read_table_stream


def start_scoring(
    stream_df: DataFrame,
    model: AffineMap,
    roles: ColumnRoles,
    output: Output,
    **trigger,
) -> StreamingQuery:
    """Deduplicate by id, score, and append to ``predictions``, a Parquet table partitioned by ``status``.

    Rows with an invalid input are quarantined in the ``rejected`` partition along with their ``inputs``.
    """
    is_valid = is_finite(*roles.inputs)
    scored_df = model.transform(
        deduplicate_stream(stream_df, roles.id), roles.inputs, roles.predictions
    ).selectExpr(
        quoted(roles.id),
        *roles.predictions,
        f"if({is_valid}, NULL, array({join_column_names(roles.inputs)})) AS inputs",
        f"if({is_valid}, 'scored', 'rejected') AS status",
    )
    writer = scored_df.writeStream.format("parquet").partitionBy("status")
    return start_query(
        writer.option("path", output.child("predictions").location), output, **trigger
    )


def stream_blind_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each streamed blind sample exactly once across restarts, with a ridge model fitted on the labelled samples.

    The first run saves the ``model``, so later runs score consistently even if the labelled samples have changed.
    """
    location = Output(spark, output)
    model_output = location.child("model")
    if not model_output.current():
        fitted_model = fit_table(
            read_valid_samples(spark, data_dir), MEASUREMENT_ROLES, RIDGE
        )
        model_output.save_all(coefficients=fitted_model.to_frame(spark))
    model = AffineMap.from_frame(
        model_output.current().read("coefficients", AffineMap.SCHEMA)
    )
    stream_df = read_table_stream(data_dir, "blind_samples", location)
    start_scoring(stream_df, model, MEASUREMENT_ROLES, location).awaitTermination()
    reader = spark.read.schema(
        f"sample_id bigint, {schema_fragment(PREDICTIONS)}, status string"
    )
    return reader.parquet(location.child("predictions").location).select(
        "sample_id", "status", *PREDICTIONS
    )
