"""File ingestion and export jobs: loading raw text, writing submissions, and exporting or upserting trials."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import finite_or_null, is_finite
from foldwise.models.linear import RIDGE, fit_table
from foldwise.operators import profiling, trials
from foldwise.operators.encoding import one_hot_expressions
from foldwise.operators.ordering import first_per_group
from foldwise.runtime import run_concurrently, materialise, stage
from foldwise.sources import csv_exports, text_files
from foldwise.sources.outputs import KeyedTable, Output
from foldwise.sources.tables import (
    ATTRIBUTES,
    INPUTS,
    MEASUREMENT_ROLES,
    PREDICTIONS,
    TARGETS,
    read_table,
)
from foldwise.streaming.replay import iter_table_batches

# A network that reaches this epoch limit is treated as not converged.
MAX_EPOCHS = 3000


def load_numeric_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse headerless measurement files with comments, from a directory of text files or the table of raw lines.

    Writes the typed tables ``labelled`` and ``blind`` and a ``quarantine`` of invalid lines.
    Returns every parsed line with its status.
    """
    parsed = stage(
        text_files.parse_numeric_lines(text_files.read_numeric_lines(spark, data_dir))
    )
    is_parseable = "status IN ('ok', 'incomplete')"
    records = parsed.filter(is_parseable).drop("line")
    Output(spark, output).save_all(
        labelled=records.filter("kind = 'labelled'").drop("kind"),
        blind=records.filter("kind <> 'labelled'").drop("kind", *TARGETS),
        quarantine=text_files.get_quarantined_lines(parsed, is_parseable),
    )
    return parsed.drop("line")


def load_categorical_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse whitespace-delimited case files, from a directory of text files or the table of raw lines.

    Writes the valid ``cases``, partitioned by problem and subset, and a ``quarantine`` of invalid lines.
    Returns every parsed line with its status.
    """
    parsed = stage(
        text_files.parse_categorical_lines(
            text_files.read_categorical_lines(spark, data_dir)
        )
    )
    with Output(spark, output).publish() as version:
        run_concurrently(
            spark,
            lambda: version.save(
                "cases",
                parsed.filter("status = 'ok'").drop("line", "status"),
                ["problem", "subset"],
            ),
            lambda: version.save(
                "quarantine", text_files.get_quarantined_lines(parsed)
            ),
        )
    return parsed.drop("line")


def csv_files_to_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw measurement files, fit a ridge model and score the blind records to build a submission.

    Writes the CSV ``submission`` and a ``quarantine`` of invalid and incomplete lines. Returns the predictions.
    """
    parsed = stage(
        text_files.parse_numeric_lines(text_files.read_numeric_lines(spark, data_dir))
    )
    records = text_files.deduplicate_records(parsed)
    model = fit_table(records.filter("kind = 'labelled'"), MEASUREMENT_ROLES, RIDGE)
    scored = model.transform(records.filter("kind = 'blind'"), INPUTS, PREDICTIONS)
    predictions = materialise(scored.select("sample_id", *PREDICTIONS)).dropna()
    with Output(spark, output).publish() as version:
        run_concurrently(
            spark,
            lambda: csv_exports.write_submission(
                predictions, version.path("submission")
            ),
            lambda: version.save(
                "quarantine", text_files.get_quarantined_lines(parsed)
            ),
        )
    return predictions


def categorical_file_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw case files and cross-tabulate attribute values against classes in the training cases.

    Writes the one-hot encoded ``cases``, ``quarantine``, ``class_counts``, ``attributes`` and ``crosstab``.
    Returns ``crosstab``.
    """
    lines = text_files.read_categorical_lines(spark, data_dir)
    parsed = stage(text_files.parse_categorical_lines(lines, single_digits=True))
    cases = parsed.filter("status = 'ok'").drop("line", "status")
    train_cases = cases.filter("subset = 'train'")
    return Output(spark, output).save_all(
        cases=cases.selectExpr("*", *one_hot_expressions(ATTRIBUTES)),
        quarantine=text_files.get_quarantined_lines(parsed),
        class_counts=profiling.class_counts(cases, ["problem", "subset"]),
        attributes=profiling.describe_codes(train_cases, ["problem"], ATTRIBUTES),
        crosstab=profiling.class_crosstab(train_cases, ["problem"], ATTRIBUTES),
    )["crosstab"]


def write_submission_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's latest blind predictions as a sorted CSV submission, then read back and return the lines.

    Writes one directory per model under ``submissions``. Non-finite predictions are written to ``set_aside``.
    """
    blind_predictions = read_table(spark, data_dir, "regression_predictions").filter(
        "stage = 'blind'"
    )
    latest_predictions = materialise(
        first_per_group(
            blind_predictions,
            ["model_id", "sample_id"],
            ["scored_at DESC", "prediction_id DESC"],
        )
    )
    with Output(spark, output).publish() as version:
        run_concurrently(
            spark,
            lambda: csv_exports.write_submission(
                latest_predictions, version.path("submissions"), ["model_id"]
            ),
            lambda: version.save(
                "set_aside", latest_predictions.filter(f"NOT {is_finite(*PREDICTIONS)}")
            ),
        )
    return csv_exports.read_submissions(spark, version.path("submissions"), "model_id")


def export_trial_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each trial's latest result as CSV under ``trials``, by dataset, then read back and return the rows."""
    layer_sizes_sql = "array_compact(layers)"
    results = trials.get_latest_attempts(
        read_table(spark, data_dir, "trials")
    ).selectExpr(
        *("trial_id", "study_id", "dataset", "category", "experiment"),
        f"concat('(', array_join({layer_sizes_sql}, ', '), if(size({layer_sizes_sql}) = 1, ',)', ')')) AS architecture",
        *(f"{finite_or_null(name)} AS {name}" for name in ("alpha", "learning_rate")),
        "batch_size",
        *(f"{finite_or_null(name)} AS {name}" for name in ("train_score", "val_score")),
        *("iterations", f"iterations < {MAX_EPOCHS} AS converged", "failure"),
    )
    with Output(spark, output).publish() as version:
        csv_exports.write_results(results, version.path("trials"), per="dataset")
    return csv_exports.read_results(spark, version.path("trials"), results.schema)


class TrialStore(KeyedTable):
    """A persistent table holding the latest attempt of each trial."""

    def __init__(self, output: Output):
        metadata_schema = "trial_id bigint, attempt bigint, study_id bigint, dataset string, family string"
        schema = f"{metadata_schema}, status string, val_score double"
        super().__init__(
            output, schema, ["trial_id"], revision="attempt", bucket=trials.TRIAL_BUCKET
        )

    def merge_attempts(self, attempts: DataFrame) -> None:
        """Upsert trial log rows. The merge is idempotent and order-independent."""
        attempts_with_status = trials.with_status(attempts)
        self.merge(
            attempts_with_status.select(
                "trial_id",
                "attempt",
                "study_id",
                "dataset",
                "family",
                "status",
                "val_score",
            )
        )


def upsert_trial_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the trial log into the trial store in batches, and return the resulting table."""
    store = TrialStore(Output(spark, output))
    for batch in iter_table_batches(read_table(spark, data_dir, "trials")):
        store.merge_attempts(batch)
    return store.read()
