"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.rows import materialize_small
from gridspread.operators.joins import salted_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to a different node in ``input_edges`` (node, other).

    A component's ID is its smallest node. Each iteration is materialized to the shared directory, and the
    number of iterations grows logarithmically with component size.
    """
    edges = materialize_small(_orient_edges(input_edges), "edges")
    while not _is_star_forest(edges):
        edges = materialize_small(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.union(roots).toDF("node", "component")


def with_min_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add ``lowest``, the minimum ``value_col`` per key, using a salted join to avoid skew from hot keys."""
    return salted_lookup(
        df,
        df.groupBy(key_col).agg(F.min(value_col).alias("lowest")),
        key_col,
        F.col(value_col),
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    joined = salted_lookup(edges, min_neighbours, "other", F.col("node"))
    return joined.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_min_per_key(edges, "node", "other")
    return _orient_edges(
        edges_with_min.select(F.explode(F.array("node", "other")), "lowest").toDF(
            "node", "other"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("is_target", "node")
    )
    roles = endpoints.groupBy("node").agg(
        (F.count_if(F.col("is_target") == 0) + F.max("is_target")).alias("n_roles")
    )
    return roles.filter("n_roles > 1").count() == 0
