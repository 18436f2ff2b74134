"""Intermediate tables written to the cluster's shared storage, so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridspread.sources.files import OwnedFolder

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="gridspread-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _get_local_temp_root().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_location(spark: SparkSession, label: str) -> str:
    """Generate a unique path in shared storage."""
    scope = _scope.get()
    return f"{scope.path if scope else get_shared_root(spark)}/gridspread-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, to avoid recomputing it each time it is used."""
    spark = df.sparkSession
    path = new_location(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block on exit.

    DataFrames built inside the block must be consumed before it exits.
    """
    folder = OwnedFolder(spark, new_location(spark, "scope"))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
