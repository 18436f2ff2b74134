"""Graph algorithms on the grid: price coupling, reachability and flow tracing.

Every timestamp is a separate graph, no larger than the grid itself. Spark builds the graphs and
partitions them by timestamp, and each is solved in memory. This takes one shuffle regardless of
path length, whereas iterative joins would take one per edge of the longest path.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.config import FULL_UTILISATION_THRESHOLD
from gridspread.functions.arrays import (
    find_cheapest_origins,
    find_component_roots,
    solve_supply_shares,
)
from gridspread.functions.numeric import safe_ratio
from gridspread.market import Market
from gridspread.operators.fundamentals import (
    CAPACITY,
    FLOWS,
    GENERATION,
    LINK,
    WIND_AND_SOLAR,
    sum_output,
)
from gridspread.operators.prices import filter_finite_prices
from gridspread.operators.spreads import compute_pair_spreads
from gridspread.sources.schemas import PRICE

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes the nodes (indexed by time, then zone code), each edge's sender and receiver index, and the edges.
_Solver = Callable[[pd.DataFrame, np.ndarray, np.ndarray, pd.DataFrame], pd.DataFrame]


def _rebatch_by_timestamp(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch input sorted by ``instant`` so that no instant is split across batches."""
    pending = None
    for batch in batches:
        pdf = batch if pending is None else pd.concat([pending, batch])
        is_last_instant = pdf["instant"] == pdf["instant"].max()
        pending = pdf[is_last_instant]
        if not is_last_instant.all():
            yield pdf[~is_last_instant]
    if pending is not None:
        yield pending


def _solve(pdf: pd.DataFrame, solver: _Solver) -> pd.DataFrame:
    is_edge = pdf["to_zone"].notna().to_numpy()
    edges, node_rows = pdf[is_edge], pdf[~is_edge]
    zone_codes, zones = pd.factorize(
        np.concatenate([node_rows["zone"], edges["zone"], edges["to_zone"]]), sort=True
    )
    time_codes, times = pd.factorize(
        np.concatenate([node_rows["instant"], edges["instant"], edges["instant"]])
    )
    node_keys, node_ids = np.unique(
        time_codes * len(zones) + zone_codes, return_inverse=True
    )
    node_row_ids, senders, receivers = np.split(
        node_ids, [len(node_rows), len(node_rows) + len(edges)]
    )
    nodes = node_rows.set_index(node_row_ids).reindex(range(len(node_keys)))
    nodes = nodes.assign(
        instant=times[node_keys // len(zones)], zone=zones[node_keys % len(zones)]
    )
    return solver(nodes, senders, receivers, edges)


def _solve_per_timestamp(
    nodes: DataFrame, edges: DataFrame, solver: _Solver, **output_types: str
) -> DataFrame:
    """Run ``solver`` on nodes ``(timestamp, zone, ...)`` and edges ``(timestamp, from_zone, to_zone, ...)``.

    Returns ``timestamp``, ``zone`` and the columns in ``output_types``, which maps names to Spark SQL types.
    """
    columns = {"instant": "long", "zone": "string", **output_types}

    def solve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _solve(pdf, solver)[list(columns)] for pdf in _rebatch_by_timestamp(batches)
        )

    return (
        nodes.unionByName(
            edges.withColumnRenamed("from_zone", "zone"), allowMissingColumns=True
        )
        .withColumn("instant", F.unix_micros("timestamp"))
        .drop("timestamp")
        .repartition("instant")
        .sortWithinPartitions("instant")
        .mapInPandas(
            solve_partition,
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
        )
        .select(F.timestamp_micros("instant").alias("timestamp"), "zone", *output_types)
    )


def price_coupling_groups(prices: DataFrame, market: Market) -> DataFrame:
    """Label each price with its connected component of equal-priced pairs, identified by its first zone."""

    def label_groups(
        nodes: pd.DataFrame, senders: np.ndarray, receivers: np.ndarray, _: pd.DataFrame
    ) -> pd.DataFrame:
        roots = find_component_roots(len(nodes), senders, receivers)
        return nodes.assign(
            group_zone=nodes["zone"].to_numpy()[roots],
            group_size=np.bincount(roots)[roots],
        )

    couplings = (
        compute_pair_spreads(prices, market)
        .where(F.col("price_a") == F.col("price_b"))
        .select(
            "timestamp",
            F.col("zone_a").alias("from_zone"),
            F.col("zone_b").alias("to_zone"),
        )
    )
    return _solve_per_timestamp(
        filter_finite_prices(prices),
        couplings,
        label_groups,
        price_eur_mwh="double",
        group_zone="string",
        group_size="long",
    )


def cheapest_reachable_zone(
    prices: DataFrame,
    flows: DataFrame,
    capacity: DataFrame,
    utilisation_threshold: float = FULL_UTILISATION_THRESHOLD,
) -> DataFrame:
    """For each price, find the cheapest zone that could supply its zone over links with spare capacity.

    Only timestamps with an uncongested link are returned. Intermediate zones don't need a price.
    """

    def find_sources(
        nodes: pd.DataFrame,
        senders: np.ndarray,
        receivers: np.ndarray,
        edges: pd.DataFrame,
    ) -> pd.DataFrame:
        costs = nodes[PRICE].fillna(np.inf).to_numpy()
        origins, hops = find_cheapest_origins(costs, senders, receivers)
        result = nodes.assign(
            source_zone=nodes["zone"].to_numpy()[origins],
            source_price=costs[origins],
            hops=hops,
        )
        return result[nodes[PRICE].notna() & nodes["instant"].isin(edges["instant"])]

    uncongested_links = (
        FLOWS.current(flows)
        .join(CAPACITY.current(capacity), ["timestamp", *LINK])
        .where(safe_ratio("flow_mw", "capacity_mw") < utilisation_threshold)
        .select("timestamp", *LINK)
    )
    node_prices = filter_finite_prices(prices).join(
        capacity.select("timestamp").distinct(), "timestamp", "left_semi"
    )
    output_types = {
        PRICE: "double",
        "source_zone": "string",
        "source_price": "double",
        "hops": "int",
    }
    sources = _solve_per_timestamp(
        node_prices, uncongested_links, find_sources, **output_types
    )
    return sources.withColumn("saving", F.col(PRICE) - F.col("source_price"))


def flow_traced_mix(generation: DataFrame, flows: DataFrame) -> DataFrame:
    """Return the wind and solar share of local generation and of supply including imports, per zone and UTC hour.

    Imports carry the sender's traced mix. Flows from or to a zone without generation are ignored.
    """

    def trace_flows(
        nodes: pd.DataFrame,
        senders: np.ndarray,
        receivers: np.ndarray,
        edges: pd.DataFrame,
    ) -> pd.DataFrame:
        has_output = nodes["total_mw"].notna().to_numpy()
        edge_mask = has_output[senders] & has_output[receivers]
        new_ids = has_output.cumsum() - 1
        nodes = nodes[has_output]
        wind_solar = nodes["wind_solar_mw"].to_numpy()
        total = nodes["total_mw"].to_numpy()
        links = (
            new_ids[senders[edge_mask]],
            new_ids[receivers[edge_mask]],
            edges["flow_mw"].to_numpy()[edge_mask],
        )
        return nodes.assign(
            local_share=wind_solar / total,
            traced_share=solve_supply_shares(wind_solar, total, *links).clip(0, 1),
        )

    hour = F.col("hour_start").alias("timestamp")
    producers = (
        GENERATION.hourly(generation)
        .where(F.col("generation_mw") > 0)
        .groupBy(hour, "zone")
        .agg(
            sum_output(*WIND_AND_SOLAR).alias("wind_solar_mw"),
            F.sum("generation_mw").alias("total_mw"),
        )
    )
    positive_flows = (
        FLOWS.hourly(flows).where(F.col("flow_mw") > 0).select(hour, *LINK, "flow_mw")
    )
    traced = _solve_per_timestamp(
        producers,
        positive_flows,
        trace_flows,
        local_share="double",
        traced_share="double",
    )
    return traced.select(
        "zone", F.col("timestamp").alias("hour_start"), "local_share", "traced_share"
    )
