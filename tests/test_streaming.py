from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from foldwise.catalogue import discover_jobs, statement
from foldwise.models.linear import RIDGE
from foldwise.operators.features import AffineMap
from foldwise.roles import ColumnRoles
from foldwise.sources import folders
from foldwise.sources.outputs import Output
from foldwise.streaming import refit, scoring
from foldwise.streaming.launch import start_query
from foldwise.streaming.replay import read_table_stream
from tests import brute_force, tables
from tests.comparing import assert_same_rows, run_sql
from tests.tables import P, X, Y


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job after its second batch is written but before Spark commits it, then restarts it."""
    original_touch = folders.touch

    def fail_after_second_version(session, location):
        original_touch(session, location)
        if "/v0000000002-" in location:
            monkeypatch.undo()
            raise InterruptedError

    def run_with_restart(job):
        monkeypatch.setattr(folders, "touch", fail_after_second_version)
        with pytest.raises(StreamingQueryException):
            job(spark, awkward_dir, tmp_path)
        result = job(spark, awkward_dir, tmp_path)
        assert len(list(Path(tmp_path, "checkpoint", "commits").glob("[0-9]"))) >= 3
        return result

    return run_with_restart


@pytest.mark.parametrize("name", ["stream_error_monitor", "stream_early_stopping"])
def test_restarted_monitor_processes_rows_exactly_once(interrupted, awkward_dir, name):
    assert_same_rows(
        interrupted(discover_jobs()[name]).toArrow(),
        run_sql(statement(name), awkward_dir),
    )


def test_restarted_refit_matches_batch_model(interrupted, awkward_dir):
    result = interrupted(refit.stream_ridge_refit).toPandas().sort_values("target")
    rows = tables.samples(awkward_dir)
    expected = brute_force.fit_linear_model(rows, RIDGE)(rows)
    predicted = (
        rows[X].to_numpy() @ result.filter(regex=r"^w\d").to_numpy().T
        + result.intercept.to_numpy()
    )
    assert result.n.tolist() == [len(rows)] * 4
    np.testing.assert_allclose(predicted, expected, atol=1e-7)
    np.testing.assert_allclose(result.train_mse, ((expected - rows[Y]) ** 2).mean())


def assert_matches_batch_scoring(result, data_dir):
    result = result.toPandas().sort_values("sample_id")
    expected = brute_force.fit_linear_model(tables.samples(data_dir), RIDGE)(
        tables.samples(data_dir, "blind_samples")
    )
    assert (
        result.sample_id.tolist()
        == tables.samples(data_dir, "blind_samples", finite=[]).sample_id.tolist()
    )
    np.testing.assert_allclose(
        result[result.status == "scored"][P], expected, atol=1e-8
    )
    assert result[result.status == "rejected"][P].isna().all(axis=None)


def test_streaming_scores_match_batch_scores(spark, tiny_dir):
    assert_matches_batch_scoring(
        scoring.stream_blind_scoring(spark, tiny_dir), tiny_dir
    )


def test_rerun_scores_new_files_with_original_model(spark, tiny_dir, tmp_path):
    labelled, blind = (
        tables.read(tiny_dir, f"{source}_samples") for source in ("labelled", "blind")
    )
    (tmp_path / "blind_samples.parquet").mkdir()
    for parts, factor in ((range(3), 1), (range(3, 5), -1)):
        labelled.assign(y1=factor * labelled.y1).to_parquet(
            tmp_path / "labelled_samples.parquet"
        )
        for part in parts:
            blind[part::5].to_parquet(
                tmp_path / "blind_samples.parquet" / f"{part}.parquet"
            )
        result = scoring.stream_blind_scoring(spark, str(tmp_path), tmp_path / "output")
    assert_matches_batch_scoring(result, tiny_dir)


def test_scoring_deduplicates_across_restarts_and_retains_rejected_inputs(
    spark, tmp_path
):
    schema = "id long, x double"
    input_dir = str(tmp_path / "inbox")
    output = Output(spark, tmp_path / "output")
    doubling_model = AffineMap(np.zeros(1), np.array([[2.0]]), np.zeros(1))
    for batch_rows in (
        [(1, 1.0), (1, 1.0), (2, np.inf)],
        [(1, 1.0), (2, np.inf), (3, 4.0)],
    ):
        spark.createDataFrame(batch_rows, schema).write.mode("append").parquet(
            input_dir
        )
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        scoring.start_scoring(
            stream_df, doubling_model, ColumnRoles("id", ("x",), ("y",)), output
        ).awaitTermination()
    stored = sorted(
        map(tuple, spark.read.parquet(output.child("predictions").location).collect())
    )
    assert stored == [
        (1, 2.0, None, "scored"),
        (2, None, [np.inf], "rejected"),
        (3, 8.0, None, "scored"),
    ]


def test_trigger_bytes_limits_batch_size(spark, tiny_dir, tmp_path):
    folder = tmp_path / "blind_samples.parquet"
    output = Output(spark, tmp_path / "output")
    folder.mkdir()
    for part in range(12):
        tables.read(tiny_dir, "blind_samples")[:10].to_parquet(
            folder / f"{part}.parquet"
        )
    stream_df = read_table_stream(
        str(tmp_path),
        "blind_samples",
        output,
        trigger_bytes=2 * (folder / "0.parquet").stat().st_size,
    )
    query = start_query(stream_df.writeStream.format("noop"), output)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [20] * 6
