import shutil

import pytest
from pyspark.sql import functions as F

from foldwise.catalogue import discover_jobs, statement
from tests.comparing import assert_same_rows, get_executed_plan, run_sql


@pytest.mark.parametrize("name", [name for name in discover_jobs() if statement(name)])
def test_job_matches_reference_sql(spark, scattered, awkward_dir, name):
    expected = run_sql(statement(name), awkward_dir)
    assert expected.num_rows
    result = discover_jobs()[name](spark, awkward_dir)
    assert_same_rows(result.toArrow(), expected)
    plan = get_executed_plan(result)
    assert [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ] == []


@pytest.mark.parametrize(
    ("name", "log", "key"),
    [
        ("regression_report", "regression_predictions", "sample_id"),
        ("epsilon_coverage", "regression_predictions", "model_id"),
        ("confusion_matrix", "class_scores", "case_id"),
    ],
)
def test_hot_join_key_triggers_adaptive_skew_join(
    spark, configure, data_dir, tmp_path, name, log, key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for table in ("labelled_samples", "categorical_cases", "fitted_models"):
        shutil.copy(f"{data_dir}/{table}.parquet", tmp_path)
    log_df = spark.read.parquet(f"{data_dir}/{log}.parquet")
    skewed_key = F.when(F.col(log_df.columns[0]) % 3 == 0, F.lit(1)).otherwise(
        F.col(key)
    )
    log_df.withColumn(key, skewed_key).write.parquet(str(tmp_path / f"{log}.parquet"))
    assert "skew=true" in get_executed_plan(discover_jobs()[name](spark, str(tmp_path)))
