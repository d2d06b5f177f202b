import os
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import pytest

from foldwise.models.shards import Shards, TrainingRows
from foldwise.roles import ColumnRoles
from foldwise.runtime import build_session, get_checkpoint_folder
from tests.tables import write_edge_case_tables

# The tests run many short jobs, so tune the JVM for fast startup rather than peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def scattered(configure):
    """Keep small tables split across many partitions and Arrow batches to simulate large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )


@pytest.fixture
def scratch_bytes(spark):
    """Return a function that reports the total size of the test's remaining files in the checkpoint folder."""
    folder = Path(urlparse(get_checkpoint_folder(spark)).path)
    existing_paths = set(folder.rglob("*"))
    return lambda: sum(
        file.stat().st_size
        for file in set(folder.rglob("*")) - existing_paths
        if file.is_file()
    )


@pytest.fixture
def lose_executors(spark):
    """Return a function that simulates executor loss by dropping all cached blocks and shuffle outputs."""

    def simulate_executor_loss() -> None:
        jsc = spark.sparkContext._jsc
        spark_env = jsc.sc().env()
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    return simulate_executor_loss


@pytest.fixture
def layout_when_large(spark, monkeypatch):
    """Return a function that reports a fit's initial tasks per core and lanes on a large table, without running it."""
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(cores << 16).selectExpr("id", "double(id) AS x", "1D AS y")

    def abort_with_layout(shards):
        raise InterruptedError(shards.holders / cores, shards.lanes)

    def get_layout(fit) -> tuple:
        with pytest.raises(InterruptedError) as exc_info:
            fit(TrainingRows(df, ColumnRoles("id", ("x",), ("y",)), "id % 5"))
        return exc_info.value.args

    monkeypatch.setattr(Shards, "_pack", lambda shards, _: abort_with_layout(shards))
    return get_layout


@pytest.fixture
def peak_bytes():
    """Return a function that measures peak Python and NumPy memory usage during a call."""

    def measure(func) -> int:
        tracemalloc.start()
        try:
            func()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return measure
