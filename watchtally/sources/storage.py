"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def validate_output_path(
    spark: SparkSession, output_path: str, *protected_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output_path`` would delete any of ``protected_paths``."""
    for path in protected_paths:
        if f"{qualify_path(spark, path)}/".startswith(
            f"{qualify_path(spark, output_path)}/"
        ):
            raise ValueError(f"Replacing {output_path} would destroy {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its file system scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the names directly under ``folder`` matching the glob ``pattern``, or ``[]`` if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def make_empty_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` and return its qualified path. Raises ``FileExistsError`` if it is not empty."""
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


class TemporaryFolder:
    """A uniquely named folder, deleted by :meth:`remove` or on application exit. Its parent is never deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
