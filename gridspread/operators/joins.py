"""Join strategies that hold up on large and skewed inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Mark a narrow table of at most ``n_rows`` rows for broadcast; a larger one is left to a shuffle join."""
    return F.broadcast(rows) if n_rows <= BROADCAST_MAX_ROWS else rows


def tasks_for(rows: DataFrame, rows_per_task: float) -> int:
    """How many tasks give each at most about ``rows_per_task`` of the rows and leave no core idle. Runs a job."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / rows_per_task),
    )


def size_aware_lookup(
    facts: DataFrame, dimension: DataFrame, key: str, n_rows: int, n_tasks: int
) -> DataFrame:
    """Join a narrow dimension of at most ``n_rows`` rows onto facts: by broadcast if small, else in ``n_tasks``."""
    if n_rows <= BROADCAST_MAX_ROWS:
        return facts.join(F.broadcast(dimension), key)
    return facts.repartition(n_tasks, key).join(
        dimension.repartition(n_tasks, key), key
    )


def side(
    rows: DataFrame, suffix: str, on: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Per-zone rows renamed for one side of a pair: ``zone_<suffix>`` and ``<value>_<suffix>``."""
    return rows.select(
        *on, *(F.col(name).alias(f"{name}_{suffix}") for name in ("zone", *values))
    )


def join_zone_pairs(
    rows: DataFrame, pairs: DataFrame, on: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each pair, both zones' ``values`` wherever both have a row for the same ``on`` columns.

    The shuffle key includes ``on``, so a zone that takes part in many pairs is still spread out.
    """
    first = side(rows, "a", on, values).join(pairs, "zone_a")
    return first.join(side(rows, "b", on, values), [*on, "zone_b"])


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    scatter_by: Column,
    key_source: DataFrame | None = None,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Left-join a large dimension, one row per ``key``, onto facts in which a few keys may dominate.

    A key with more than ``rows_per_salt`` facts is split into as many salts as it needs, and only
    its dimension row is repeated. Keys are counted in ``key_source`` if that is cheaper to read.
    Should more keys be hot than can be broadcast, the lightest of them are joined unsalted.
    """
    hot = F.broadcast(
        (facts if key_source is None else key_source)
        .groupBy(F.col(key).alias("hot_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("n_salts"))
        .filter(F.col("n_salts") > 1)
        .orderBy(F.desc("n_salts"), "hot_key")
        .limit(BROADCAST_MAX_ROWS)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))

    def salted(rows: DataFrame, salt: Column) -> DataFrame:
        marked = rows.join(hot, F.col(key).eqNullSafe(F.col("hot_key")), "left")
        return marked.select(*rows.columns, salt.alias("salt"))

    scattered = salted(facts, F.pmod(F.xxhash64(scatter_by), n_salts))
    repeated = salted(dimension, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return scattered.join(repeated, [key, "salt"], "left").drop("salt")
