"""File and directory operations that Spark has no API for, on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to, for libraries that open files directly."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path, which may be a glob."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    statuses = filesystem.globStatus(hadoop_path) or []
    return sum(
        filesystem.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from `source` into `target`, which must not contain files with the same names."""
    filesystem, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    filesystem.mkdirs(target_path)
    for status in filesystem.listStatus(source_path):
        file_path = status.getPath()
        if not filesystem.rename(
            file_path, target_path.suffix(f"/{file_path.getName()}")
        ):
            raise OSError(f"Could not move {file_path.toString()} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line of text to a file, overwriting any existing content."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as file:
        file.write(f"{line}\n".encode())


def read_line(spark: SparkSession, path: str) -> str:
    """Return the line written by `write_line`, or an empty string if the file is missing or partially written."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode().rpartition("\n")[0]


class ManagedDirectory:
    """A directory created and owned by this object. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = f"{parent}/{name}"
        self._filesystem, self._hadoop_path = _get_fs_and_path(spark, self.path)
        if self._filesystem.exists(self._hadoop_path):
            raise FileExistsError(self.path)
        self._filesystem.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._hadoop_path, True)
