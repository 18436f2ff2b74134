"""Temporary SQL views over stored tables, refreshed after every write by any job or session in this application."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridspread.sources import files

# Maps (session ID, view name) to (table ID, function that reads the table).
_views: dict[tuple[str, str], tuple[tuple[str, str], Callable[[], DataFrame]]] = {}
_lock = threading.Lock()


def _table_id(spark: SparkSession, path: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, files.qualify_path(spark, path)


def expose(
    spark: SparkSession, view_name: str, path: str, read_table: Callable[[], DataFrame]
) -> None:
    """Register the table at ``path`` as the temporary view ``view_name`` in the session."""
    with _lock:
        _views[spark._jsparkSession.sessionUUID(), view_name] = (
            _table_id(spark, path),
            read_table,
        )
        read_table().createOrReplaceTempView(view_name)


def refresh(spark: SparkSession, path: str) -> None:
    """Refresh all views registered for the table at ``path``."""
    updated_table_id = _table_id(spark, path)
    with _lock:
        for (_, view_name), (table_id, read_table) in _views.items():
            if table_id == updated_table_id:
                read_table().createOrReplaceTempView(view_name)
