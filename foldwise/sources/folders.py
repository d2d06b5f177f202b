"""File operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def children(spark: SparkSession, location: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, path = _resolve(spark, location)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    fs.create(path, False).close()


def write_text(spark: SparkSession, location: str, content: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class ManagedFolder:
    """A new, empty, uniquely named folder under ``parent``. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/foldwise-{uuid.uuid4().hex}"
        self._files, self._path = _resolve(spark, self.location)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def default_root(spark: SparkSession) -> str:
    """Return the scheme and host of the default file system, which unqualified paths resolve against."""
    fs, path = _resolve(spark, "/")
    return fs.makeQualified(path).toString().rstrip("/")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a location with the scheme and host of its underlying file system, resolving any mount table."""
    fs, path = _resolve(spark, location)
    path = fs.makeQualified(path)
    missing_segments = []
    while not fs.exists(path):
        path, missing_segments = path.getParent(), [path.getName(), *missing_segments]
    return "/".join([fs.resolvePath(path).toString().rstrip("/"), *missing_segments])


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of a location, without the scheme and host."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().getPath()
