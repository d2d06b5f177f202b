import numpy as np
import pandas as pd
import pytest

from foldwise.catalogue import statement
from foldwise.models.linear import RIDGE
from foldwise.plans import files
from foldwise.sources import text_files
from foldwise.sources.outputs import KeyedTable, Output
from foldwise.streaming.replay import iter_table_batches
from tests import brute_force, tables
from tests.comparing import assert_same_rows, read_submission, run_sql
from tests.tables import P


@pytest.mark.parametrize(
    "read", [text_files.read_numeric_lines, text_files.read_categorical_lines]
)
def test_reading_text_directory_matches_lines_table(
    spark, configure, tiny_dir, tmp_path, read
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = read(spark, tiny_dir).toArrow()
    raw_dir = tmp_path / "raw files+1"
    for file_name, file_df in (
        lines.to_pandas().sort_values("line_no").groupby("file_name")
    ):
        (raw_dir / file_name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / file_name).write_text(
            "\n".join(file_df.line) + "\n", encoding="utf-8", newline=""
        )
    assert_same_rows(read(spark, str(raw_dir)).toArrow(), lines)


def test_load_is_idempotent_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        status_df = files.load_numeric_files(spark, awkward_dir, tmp_path)
    version = Output(spark, tmp_path).current()
    labelled, blind, quarantine = (
        pd.read_parquet(version.path(name))
        for name in ("labelled", "blind", "quarantine")
    )
    assert len(labelled) + len(blind) + len(quarantine) == status_df.count()
    assert "y1" in labelled and "y1" not in blind
    assert quarantine[quarantine.line.str.startswith("8,1e999")].reason.tolist() == [
        "bad_number"
    ]


def test_csv_files_produce_sorted_submission(spark, scattered, awkward_dir, tmp_path):
    result = (
        files.csv_files_to_submission(spark, awkward_dir, tmp_path)
        .toPandas()
        .sort_values("sample_id")
    )
    lines = (
        run_sql(statement("load_numeric_files"), awkward_dir)
        .to_pandas()
        .query("status == 'ok'")
    )
    records = lines.sort_values(["sample_id", "file_name", "line_no"]).drop_duplicates(
        ["kind", "sample_id"]
    )
    expected = brute_force.fit_linear_model(records.query("kind == 'labelled'"), RIDGE)(
        records.query("kind == 'blind'")
    )
    np.testing.assert_allclose(result[P], expected, atol=1e-8)
    submission = read_submission(Output(spark, tmp_path).current().path("submission"))
    np.testing.assert_allclose(submission, expected, atol=1e-8)


def test_submission_is_empty_without_labelled_records(spark, tiny_dir, tmp_path):
    tables.read(tiny_dir, "numeric_lines").query("kind == 'blind'").to_parquet(
        tmp_path / "numeric_lines.parquet"
    )
    assert files.csv_files_to_submission(spark, str(tmp_path)).isEmpty()


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    output = Output(spark, tmp_path)
    output.save_all(rows=spark.range(1))
    with pytest.raises(InterruptedError), output.publish() as version:
        version.save("rows", spark.range(2))
        raise InterruptedError
    assert output.current().read("rows").count() == 1
    output.save_all(rows=spark.range(3))
    assert output.current().read("rows").count() == 3


def test_batches_of_multi_file_table_contain_each_row_exactly_once(spark, tmp_path):
    spark.range(400, numPartitions=40).write.parquet(str(tmp_path / "table"))
    batches = iter_table_batches(spark.read.parquet(str(tmp_path / "table")))
    assert sorted(row.id for batch in batches for row in batch.collect()) == list(
        range(400)
    )


def test_merge_keeps_highest_revision_across_replays_and_snapshots(spark, tmp_path):
    schema = "key int, revision int, value string"
    batches = [
        [(1, 2, "new"), (1, 1, "old"), (2, 1, "old")],
        [(1, 1, "old"), (2, 3, "new")],
        [(3, 1, "new")],
    ]
    for batch in [*batches, batches[0], [], [(3, 1, "equal revision")]]:
        table = KeyedTable(
            Output(spark, tmp_path), schema, ["key"], "revision", snapshot_every=2
        )
        table.merge(spark.createDataFrame(batch, schema))
    assert sorted(map(tuple, table.read().collect())) == [
        (1, 2, "new"),
        (2, 3, "new"),
        (3, 1, "new"),
    ]
    assert list(tmp_path.glob("*/snapshot"))


def test_merge_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(
        Output(spark, tmp_path),
        "id bigint, revision int",
        ["id"],
        "revision",
        "id div 10",
        2,
    )
    table.merge(spark.range(30).selectExpr("id", "0 AS revision"))
    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/changes/key_bucket=[02]/*.parquet")
    }
    # Corrupt the unaffected buckets so that any attempt to read them fails.
    for path in unaffected_files:
        path.write_bytes(b"not Parquet")
    for revision in (1, 2):
        batch_df = spark.range(12, 15).selectExpr("id", f"{revision} AS revision")
        table.merge(batch_df)
    assert table.read_around(batch_df).count() == 10 and len(unaffected_files) == 2
    assert [bucket_dir.name for bucket_dir in tmp_path.glob("*/snapshot/*=*")] == [
        "key_bucket=1"
    ]
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert dict(table.read().collect()) == {
        key: 2 * (12 <= key < 15) for key in range(30)
    }
