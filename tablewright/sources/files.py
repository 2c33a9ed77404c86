"""Helpers for listing folders and reading and writing small text files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Join a path or URI with a name."""
    return f"{str(folder).rstrip('/')}/{name}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder recursively."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getFileCount()


def read_text(spark: SparkSession, file_path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, path = resolve_hadoop_path(spark, file_path)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    fs, path = resolve_hadoop_path(spark, file_path)
    temp_path = path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"could not create {file_path}")


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
