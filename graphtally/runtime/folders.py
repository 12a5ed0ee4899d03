"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so paths resolve the same way as in Spark.
"""

import re
import uuid

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape ``path`` for Spark's readers, which, unlike its writers, treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI, as required by non-Spark readers."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not (
        filesystem.exists(hadoop_path)
        and (statuses := filesystem.listStatus(hadoop_path))
    ):
        return []
    # Fetch the paths as a single "{a,b,c}" string: one Py4J call per entry takes seconds for thousands of entries.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        f",{listing[1:-1]}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[
            1:
        ]
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move the file ``source`` to ``target``. Fails if ``target`` already exists."""
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedFolder:
    """A folder under ``parent`` with a unique generated name, so it contains only this run's output.

    The library only ever deletes these folders and their completion markers.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._filesystem, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        self._spark, self._marker = spark, None

    def mark_complete(self, marker_dir: str) -> None:
        """Create an empty marker file named after this folder in ``marker_dir``."""
        create_file(self._spark, f"{marker_dir}/{self.name}")
        _, self._marker = _resolve_hadoop_path(self._spark, f"{marker_dir}/{self.name}")

    def remove(self) -> None:
        if self._marker:
            self._filesystem.delete(self._marker, False)
        self._filesystem.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._filesystem.mkdirs(self._hadoop_path)
        self._filesystem.deleteOnExit(self._hadoop_path)
