"""File system operations missing from the DataFrame API, using the session's Hadoop configuration."""

import re

from pyspark.sql import SparkSession

# NUL is a safe delimiter because it cannot appear in a path.
_SEPARATOR = "\0"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path with the scheme Spark would use, so that other libraries resolve it to the same location."""
    if re.match(r"\w+:", location):
        return location
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist.

    The paths are fetched from the JVM as a single string to avoid a Py4J round trip per entry.
    """
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(entries)
        .mkString(_SEPARATOR)
    )
    return sorted(
        entry.rpartition("/")[2] for entry in joined_paths.split(_SEPARATOR) if entry
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Register a folder for deletion when the application exits."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.deleteOnExit(path)


def delete_tree(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)
