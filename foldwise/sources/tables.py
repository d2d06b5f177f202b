"""Schemas and shared cleaning logic for the standard tables.

Rows that share an id are exact duplicates, so ``distinct`` on the required columns deduplicates by id. Its partial
aggregation drops duplicates before the shuffle, however many an id has. ``lineitem`` has no id and is not
deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import is_finite, schema_fragment
from foldwise.roles import CategoricalDomain, ColumnRoles

INPUTS = tuple(f"x{i}" for i in range(1, 13))
TARGETS = ("y1", "y2", "y3", "y4")
MEASUREMENT_ROLES = ColumnRoles("sample_id", INPUTS, TARGETS)
INPUTS_ONLY = ColumnRoles("sample_id", INPUTS)
TARGETS_ONLY = ColumnRoles("sample_id", (), TARGETS)
PREDICTIONS = MEASUREMENT_ROLES.predictions

# The six categorical attributes of a case and their cardinalities.
ATTRIBUTES = CategoricalDomain(("a1", "a2", "a3", "a4", "a5", "a6"), (3, 3, 2, 3, 4, 2))
VALID_CASE_SQL = f"coalesce(label IN (0, 1), false) AND {ATTRIBUTES.contains_sql()}"

SCHEMAS = {
    "labelled_samples": f"sample_id bigint, {schema_fragment(INPUTS + TARGETS)}",
    "blind_samples": f"sample_id bigint, {schema_fragment(INPUTS)}",
    "categorical_cases": (
        f"case_id bigint, problem string, subset string, label int, {schema_fragment(ATTRIBUTES.attributes, 'int')}, tag string"
    ),
    "numeric_lines": "file_name string, line_no bigint, kind string, line string",
    "categorical_lines": "file_name string, line_no bigint, problem string, subset string, line string",
    "fitted_models": "model_id bigint, family string, dataset string, epsilon double, notes string",
    "regression_predictions": (
        "prediction_id bigint, model_id bigint, sample_id bigint, stage string, "
        f"{schema_fragment(PREDICTIONS)}, scored_at timestamp_ntz"
    ),
    "class_scores": (
        "score_id bigint, model_id bigint, case_id bigint, stage string, predicted int, score double, "
        "scored_at timestamp_ntz"
    ),
    "trials": (
        "trial_id bigint, attempt bigint, study_id bigint, dataset string, family string, metric string, "
        "category string, experiment string, layers array<int>, activation string, solver string, alpha double, "
        "learning_rate double, batch_size string, momentum double, early_stopping boolean, kernel string, c double, "
        "gamma string, criterion string, max_depth int, k int, distance string, train_score double, "
        "val_score double, iterations int, failure string, finished_at timestamp_ntz"
    ),
    "epoch_log": (
        "trial_id bigint, fold bigint, epoch bigint, loss double, val_loss double, train_acc double, "
        "val_acc double, logged_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet file or folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_valid_samples(
    samples_df: DataFrame, roles: ColumnRoles = MEASUREMENT_ROLES
) -> DataFrame:
    """Return the deduplicated samples whose inputs and targets are all finite."""
    return roles.select(samples_df).filter(is_finite(*roles.values)).distinct()


def get_invalid_rows(
    samples_df: DataFrame, roles: ColumnRoles = MEASUREMENT_ROLES
) -> DataFrame:
    """Return the rows that ``get_valid_samples`` rejects as invalid."""
    return samples_df.filter(f"NOT {is_finite(*roles.values)}")


def read_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the labelled samples whose values are all finite."""
    return get_valid_samples(read_table(spark, data_dir, "labelled_samples"))


def read_blind_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the blind samples, including invalid ones."""
    return read_table(spark, data_dir, "blind_samples").distinct()


def read_invalid_blind_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the blind rows with invalid inputs, which get no prediction and are omitted from submissions."""
    return get_invalid_rows(read_table(spark, data_dir, "blind_samples"), INPUTS_ONLY)


def read_all_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and blind rows with a ``source`` column, keeping duplicates. Blind rows have null targets."""
    labelled_df, blind_df = (
        read_table(spark, data_dir, f"{source}_samples").selectExpr(
            f"'{source}' AS source", "*"
        )
        for source in ("labelled", "blind")
    )
    return labelled_df.unionByName(blind_df, allowMissingColumns=True)


def read_valid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate cases with a 0/1 label and in-range attributes, encoded as a single ``pattern`` column."""
    valid_df = read_table(spark, data_dir, "categorical_cases").filter(VALID_CASE_SQL)
    pattern_expr = f"{ATTRIBUTES.pattern_sql()} AS pattern"
    return valid_df.selectExpr(
        "case_id", "problem", "subset", "label", pattern_expr
    ).distinct()


def read_invalid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows that ``read_valid_cases`` rejects as invalid."""
    return read_table(spark, data_dir, "categorical_cases").filter(
        f"NOT ({VALID_CASE_SQL})"
    )
