"""Scratch space that outlives any executor: folders of our own inside the cluster's `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import resolve_hadoop_path
from martwright.sources.table import CODEC

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` exits, or else on application exit."""
    parent_folder = _scope_folder.get()
    folder = f"{parent_folder or _get_scratch_root(spark).rstrip('/')}/martwright-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if parent_folder is None:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they do not accumulate in a long-running job.

    Use this for steps that write their result to a table. DataFrames materialized inside cannot be read afterwards.
    """
    folder = create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to scratch Parquet files and read it back, so that it is computed only once.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer accurate size statistics,
    so the result is broadcast exactly when it is below the broadcast threshold.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.partitionBy(*partition_by).parquet(path, compression=CODEC)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()
