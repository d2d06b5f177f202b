import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from foldwise.runtime import Relay, get_checkpoint_folder, stage


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    """Create a fake SparkSession that records the directories passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings, folders=checkpoint_dirs)


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert [get_checkpoint_folder(session)] == session.folders == ["hdfs:///scratch"]


def test_local_mode_sets_default_checkpoint_dir():
    session = make_fake_session("local[2]", {})
    assert [get_checkpoint_folder(session)] == session.folders


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session("yarn", {}))


def test_staged_table_is_readable_after_shuffle_cleanup(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 5
    staged_df = stage(spark.range(100).repartition(3, "id"))
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files and staged_df.count() == 100


def test_relay_deletes_only_its_own_stale_tables(spark, lose_executors):
    def get_staging_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    source_df = stage(spark.range(3))
    with Relay(spark) as relay:
        first_df = relay.advance(source_df.selectExpr("id + 1 AS id"))
        second_df = relay.advance(first_df.selectExpr("2 * id AS id"))
        lose_executors()
        assert (
            sorted(second_df.collect()) == [(2,), (4,), (6,)]
            and not get_staging_dir(first_df).exists()
        )
    assert (
        get_staging_dir(source_df).exists() and not get_staging_dir(second_df).exists()
    )
