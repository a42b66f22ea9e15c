"""Filesystem operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support the same storage and credentials as Spark.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark resolves it, such as ``hdfs://host/...``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class ManagedDirectory:
    """A directory that this object creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self, entry: str = "") -> None:
        """Recursively delete one entry or, by default, the whole directory."""
        self._filesystem.delete(self._location.suffix(f"/{entry}"), True)

    def remove_at_exit(self) -> None:
        """Delete the directory and its contents when the Spark application exits."""
        self._filesystem.deleteOnExit(self._location)
