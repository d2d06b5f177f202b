"""Spark session setup, shared scratch storage and other common job utilities."""

import gc
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_table
from foldwise.sources import folders

SEED = 42

# While staging a table, clean up shuffle files eagerly so they do not accumulate in iterative jobs, and keep the
# Arrow batches sent to Python small because they are allocated outside the executor heap.
STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Spark local property that holds the current thread's folder for temporary tables.
TEMP_FOLDER_PROPERTY = "foldwise.passingFolder"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for this library. Any other session also works."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("foldwise").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="foldwise-")
    active_folder = sc.getCheckpointDir()
    if (
        not active_folder
        or f"{urlparse(folder).path.rstrip('/')}/" not in f"{active_folder}/"
    ):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/foldwise-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    Like ``materialise``, but with compression, column pruning and predicate pushdown, which suit large or wide tables.
    """
    temp_folder = get_temp_folder(frame.sparkSession)
    return _stage_to_parquet(
        (
            f"{temp_folder}/{uuid.uuid4().hex}"
            if temp_folder
            else new_scratch_path(frame.sparkSession)
        ),
        frame,
    )


def get_temp_folder(spark: SparkSession) -> str | None:
    """Return this thread's temporary staging folder, or ``None`` outside a ``passing_tables`` block."""
    return spark.sparkContext.getLocalProperty(TEMP_FOLDER_PROPERTY)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's ``stage`` calls, including via ``run_concurrently``, to a folder that is deleted on exit.

    This keeps disk usage constant for a step that runs many times and retains only a few numbers.
    """
    temp_folder = folders.ManagedFolder(spark, get_checkpoint_folder(spark))
    sc = spark.sparkContext
    previous_location = sc.getLocalProperty(TEMP_FOLDER_PROPERTY)
    sc.setLocalProperty(TEMP_FOLDER_PROPERTY, temp_folder.location)
    try:
        yield
    finally:
        sc.setLocalProperty(TEMP_FOLDER_PROPERTY, previous_location)
        temp_folder.remove()


def _stage_to_parquet(
    folder: str, frame: DataFrame, options: dict[str, str] | None = None
) -> DataFrame:
    with unless_set(frame.sparkSession, STAGING_CONF):
        frame.write.options(**options or {}).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


class Relay:
    """Context manager that stages the state of an iterative job, retaining only the latest table.

    Each table is deleted once the next is fully written, and the last is deleted on exit. The state therefore
    survives executor loss, and at most two tables are on disk regardless of the number of iterations.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, None

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *_) -> None:
        self._move_to(None)

    def advance(
        self, frame: DataFrame, options: dict[str, str] | None = None
    ) -> DataFrame:
        """Stage ``frame``, which may depend on the previous table, then delete the previous table.

        ``options`` are passed to the Parquet writer.
        """
        folder = folders.ManagedFolder(self._spark, get_checkpoint_folder(self._spark))
        staged_df = _stage_to_parquet(f"{folder.location}/table", frame, options)
        self._move_to(folder)
        return staged_df

    def _move_to(self, folder: folders.ManagedFolder | None) -> None:
        if self._folder:
            self._folder.remove()
        self._folder = folder


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative where broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def shipped(spark: SparkSession, value) -> Iterator[Callable[[], object]]:
    """Serialise a model-sized value and yield a function that tasks call to load it.

    Spark broadcasts large task closures automatically, but retains their files until a later garbage collection.
    Large values are instead broadcast explicitly and destroyed on exit, so hundreds of iterations do not fill the disk.
    """
    payload = cloudpickle.dumps(value)
    if len(payload) < 1 << 19:
        yield lambda: pickle.loads(payload)
        return
    broadcast_payload = spark.sparkContext.broadcast(payload)
    try:
        yield lambda: pickle.loads(broadcast_payload.value)
    finally:
        broadcast_payload.destroy()


def freeze_worker_gc() -> None:
    """Exclude a Python worker's imported modules from the full garbage collection that runs after each task.

    Traversing pandas and Arrow objects takes longer than a short task, and an iterative fit runs thousands of those.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as weights or trial scores. NaN becomes null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        to_table(rows, to_arrow_schema(struct_type)), struct_type
    )


def schema_with_column(frame: DataFrame, name: str, data_type: str) -> StructType:
    """Return the schema of ``frame`` plus one column, for use with a map function that appends that column."""
    return StructType([*frame.schema.fields]).add(name, data_type)
