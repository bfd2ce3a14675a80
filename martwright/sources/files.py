"""File utilities built on the Hadoop FileSystem API, supporting HDFS, object stores and local disk."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves identically in every session."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder` (non-recursive), or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_stats(spark: SparkSession, folder: str) -> dict[str, tuple[int, int]]:
    """Map each entry name in `folder` (non-recursive) to its size and modification time.

    Return an empty dict if `folder` does not exist.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {
        status.getPath().getName(): (status.getLen(), status.getModificationTime())
        for status in statuses
    }


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, if any, without fetching the others from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    sorted_matches = fs.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")
