"""Data profiling of the standard tables, to inform feature and model selection."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import is_finite
from foldwise.operators import information
from foldwise.operators.correlation import PairMoments
from foldwise.operators.features import AffineMap, explained_variance_spectrum
from foldwise.operators.moments import table_moments
from foldwise.operators.profiling import (
    NumericProfile,
    class_counts,
    column_name,
    describe_codes,
    unpivot_finite_values,
)
from foldwise.operators.quantiles import approximate_quartiles
from foldwise.operators.regression_metrics import error_bounds
from foldwise.runtime import (
    run_concurrently,
    materialise,
    passing_tables,
    create_small_dataframe,
    stage,
)
from foldwise.sources import tables
from foldwise.sources.outputs import Output, OutputVersion
from foldwise.sources.tables import INPUTS, INPUTS_ONLY, TARGETS, TARGETS_ONLY

COLUMNS = INPUTS + TARGETS
SPECTRUM_SCHEMA = "component int, share double, cumulative double, dims_90 int"


def _read_labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "labelled_samples")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the labelled samples: missing rate, moments, skewness, min, max and exact quartiles."""
    return NumericProfile(_read_labelled_samples(spark, data_dir), COLUMNS).describe()


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the column quartiles of the labelled and blind samples in one scan, with at most 0.1% rank error."""
    values_df = unpivot_finite_values(
        tables.read_all_samples(spark, data_dir), COLUMNS, ["source"]
    )
    quartiles_df = approximate_quartiles(values_df, ["source", "column"])
    return quartiles_df.selectExpr(
        "source", column_name(COLUMNS), "percent", "n", "estimate"
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each column of the labelled samples, with a data-driven bin count."""
    return NumericProfile(_read_labelled_samples(spark, data_dir), COLUMNS).histograms()


def column_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth 200-point density curve for each column of the labelled samples."""
    return NumericProfile(_read_labelled_samples(spark, data_dir), COLUMNS).densities()


def outlier_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the inputs by the fraction of values more than three standard deviations from the mean."""
    return NumericProfile(_read_labelled_samples(spark, data_dir), INPUTS).outliers()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the inputs and among the targets, flagging redundant input pairs."""
    return PairMoments(_read_labelled_samples(spark, data_dir), COLUMNS).matrix(
        INPUTS, TARGETS
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mutual information of each input-target pair, capturing linear and non-linear dependence."""
    return information.mutual_information(
        materialise(_read_labelled_samples(spark, data_dir).distinct()), INPUTS, TARGETS
    )


def binned_mutual_information(
    spark: SparkSession, data_dir: str, bins: int | None = None
) -> DataFrame:
    """Screen the inputs by mutual information with each target, using quantile bins instead of a neighbour search."""
    return information.compute_binned_mutual_information(
        materialise(_read_labelled_samples(spark, data_dir).distinct()),
        INPUTS,
        TARGETS,
        bins,
    )


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each principal component's explained variance ratio and the number of components needed to reach 90%."""
    inputs_df = tables.get_valid_samples(
        _read_labelled_samples(spark, data_dir), INPUTS_ONLY
    )
    return create_small_dataframe(
        spark,
        explained_variance_spectrum(table_moments(inputs_df, INPUTS)),
        SPECTRUM_SCHEMA,
    )


def target_error_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound the achievable mean Euclidean error by the nearest-target distance and the mean-prediction baseline."""
    return error_bounds(
        materialise(
            tables.get_valid_samples(
                _read_labelled_samples(spark, data_dir), TARGETS_ONLY
            )
        ),
        TARGETS_ONLY,
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases of each class in every problem's training and test set."""
    cases_df = tables.read_table(spark, data_dir, "categorical_cases").filter(
        "label IS NOT NULL"
    )
    return class_counts(
        cases_df.select("case_id", "problem", "subset", "label").distinct(),
        ["problem", "subset"],
    )


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each categorical attribute of the valid cases by problem and subset, including its distinct values."""
    cases_df = (
        tables.read_table(spark, data_dir, "categorical_cases")
        .filter(tables.VALID_CASE_SQL)
        .drop("tag", "label")
    )
    return describe_codes(cases_df.distinct(), ["problem", "subset"], tables.ATTRIBUTES)


def _write_distributions(df: DataFrame, version: OutputVersion) -> None:
    profile = NumericProfile(df, COLUMNS)
    version.save_all(
        columns=profile.describe(),
        outliers=profile.outliers(),
        histograms=profile.histograms(),
        densities=profile.densities(),
    )


def _write_correlations(df: DataFrame, version: OutputVersion) -> int:
    """Write the correlation tables and return the number of redundant input pairs."""
    pair_moments = PairMoments(df, COLUMNS)
    correlations_df = pair_moments.matrix(INPUTS, TARGETS)
    version.save_all(
        correlations=correlations_df,
        redundant_pairs=correlations_df.filter("redundant"),
    )
    return len(pair_moments.redundant_pairs(INPUTS))


def _write_components(samples_df: DataFrame, version: OutputVersion) -> int | None:
    """Write the PCA tables and return how many components explain 90% of the variance, or None with no variance."""
    inputs_df = INPUTS_ONLY.select(samples_df).filter(is_finite(*INPUTS))
    moments = table_moments(inputs_df, INPUTS)
    spectrum = explained_variance_spectrum(moments)
    version.save(
        "spectrum",
        create_small_dataframe(samples_df.sparkSession, spectrum, SPECTRUM_SCHEMA),
    )
    if moments:
        projected_df = AffineMap.principal_components(moments, 2).transform(
            inputs_df, INPUTS, ["pc1", "pc2"]
        )
        version.save("components", projected_df.drop(*INPUTS))
    return spectrum[0][-1] if spectrum else None


def numeric_dataset_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the labelled measurements and diagnose whether the inputs are redundant or low-dimensional.

    Writes ``columns``, ``outliers``, ``histograms``, ``densities``, ``correlations``, ``redundant_pairs``,
    ``mutual_information``, ``spectrum``, ``components`` and ``diagnosis``. Returns the single-row ``diagnosis``.
    """
    labelled_df = _read_labelled_samples(spark, data_dir)
    with Output(spark, output).publish() as version, passing_tables(spark):
        deduplicated_df = stage(labelled_df.distinct())
        (row_count, incomplete_count), distinct_count, redundant_count, dims_90, *_ = (
            run_concurrently(
                spark,
                labelled_df.selectExpr(
                    "count(*)", f"count_if(NOT {is_finite(*COLUMNS)})"
                ).first,
                deduplicated_df.count,
                lambda: _write_correlations(labelled_df, version),
                lambda: _write_components(deduplicated_df, version),
                lambda: _write_distributions(labelled_df, version),
                lambda: version.save(
                    "mutual_information",
                    information.mutual_information(deduplicated_df, INPUTS, TARGETS),
                ),
            )
        )
        counts = (
            row_count,
            len(INPUTS),
            len(TARGETS),
            row_count - distinct_count,
            incomplete_count,
        )
        diagnosis_df = create_small_dataframe(
            spark,
            [
                (
                    *counts,
                    redundant_count,
                    redundant_count > 0,
                    dims_90,
                    dims_90 and dims_90 < len(INPUTS) // 2,
                )
            ],
            "n_rows bigint, n_inputs int, n_targets int, duplicate_rows bigint, incomplete_rows bigint, "
            "redundant_pairs int, redundant boolean, dims_90 int, low_dimensional boolean",
        )
        return version.save("diagnosis", diagnosis_df)
