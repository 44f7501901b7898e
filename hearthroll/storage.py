"""File helpers built on the Hadoop FileSystem API, so they work with any storage that Spark supports."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _open(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _open(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _open(spark, location)
    file_system.createNewFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, with a scheme and an absolute path."""
    file_system, path = _open(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _open(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    file_system, path = _open(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def list_file_sizes(spark: SparkSession, location: str, pattern: str) -> dict[str, int]:
    """Return a name-to-size mapping of the entries directly under ``location`` that match a glob pattern."""
    file_system, path = _open(spark, location)
    if not file_system.exists(path):
        return {}
    entries = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the folders directly under ``location``, or an empty list if it does not exist."""
    file_system, path = _open(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    )


def require_distinct_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if both paths are the same location, so jobs that reuse input table names cannot overwrite their inputs."""
    if qualify_path(spark, source) == qualify_path(spark, output):
        raise ValueError(
            f"Writing to {output} would replace the input tables; name another output folder"
        )
