"""Tests comparing the graph operators and zone pair scan with brute-force reference implementations."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from gridspread import MarketData
from gridspread.functions.arrays import (
    find_cheapest_origins,
    find_component_roots,
    solve_supply_shares,
)
from gridspread.operators.pair_scan import scan_zone_pairs
from gridspread.plans import common_sql, grid, grid_sql, spreads_sql
from tests.support import assert_same_rows, make_prices_df, records, run_sql

N_NODES = 9
graphs = st.lists(
    st.tuples(st.integers(0, N_NODES - 1), st.integers(0, N_NODES - 1)), max_size=16
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def to_endpoint_arrays(edges):
    return np.array(edges, dtype=int).reshape(-1, 2).T


def compute_hop_distances(edges):
    hops = np.full((N_NODES, N_NODES), np.inf)
    hops[tuple(to_endpoint_arrays(edges))] = 1
    np.fill_diagonal(hops, 0)
    for via in range(N_NODES):
        hops = np.minimum(hops, hops[:, [via]] + hops[[via], :])
    return hops


@deterministic_settings
@given(edges=graphs)
def test_component_roots(edges):
    connected = np.isfinite(
        compute_hop_distances(edges + [edge[::-1] for edge in edges])
    )
    assert (
        find_component_roots(N_NODES, *to_endpoint_arrays(edges)).tolist()
        == connected.argmax(axis=0).tolist()
    )


@deterministic_settings
@given(
    edges=graphs,
    costs=st.lists(
        st.sampled_from([-1.0, 0.0, -0.0, 2.0, np.inf]),
        min_size=N_NODES,
        max_size=N_NODES,
    ),
)
def test_cheapest_origins(edges, costs):
    hops = compute_hop_distances(edges)
    nodes = range(N_NODES)
    expected = [
        min((costs[o], hops[o, n], o) for o in nodes if np.isfinite(hops[o, n]))[1:]
        for n in nodes
    ]
    origins, path_lengths = find_cheapest_origins(
        np.array(costs), *to_endpoint_arrays(edges)
    )
    assert list(zip(path_lengths, origins)) == expected


def test_graph_traversal_has_no_path_length_limit():
    chain = np.random.default_rng(1).permutation(2000)
    assert set(find_component_roots(len(chain), chain[:-1], chain[1:])) == {0}
    costs = np.where(np.arange(len(chain)) == chain[0], 1.0, 2.0)
    assert find_cheapest_origins(costs, chain[:-1], chain[1:])[1][
        chain
    ].tolist() == list(range(len(chain)))


def test_supply_shares_are_exact_when_cycle_flow_far_exceeds_generation():
    flow = 1e6
    shares = solve_supply_shares(
        np.array([1.0, 0.0, 1.0]),
        np.array([1.0, 1.0, 4.0]),
        *to_endpoint_arrays([(0, 1), (1, 0)]),
        np.full(2, flow),
    )
    assert shares == approx(
        [(flow + 1) / (2 * flow + 1), flow / (2 * flow + 1), 0.25], rel=1e-9
    )


@deterministic_settings
@given(graphs, st.integers(0, 1000))
def test_supply_shares_match_dense_solver_for_mixed_flow_magnitudes(edges, seed):
    rng, (sources, targets) = np.random.default_rng(seed), to_endpoint_arrays(edges)
    traced_generation = rng.uniform(0, 1, N_NODES)
    flows = rng.choice([0.1, 1e4], len(edges))
    inflows = np.zeros((N_NODES, N_NODES))
    np.add.at(inflows, (targets, sources), flows)
    expected = np.linalg.solve(
        np.diag(1 + inflows.sum(axis=1)) - inflows, traced_generation
    )
    assert solve_supply_shares(
        traced_generation, np.ones(N_NODES), sources, targets, flows
    ) == approx(expected, rel=1e-9)


def test_large_high_flow_cycle_is_solved_without_dense_matrix():
    ring = np.arange(10_000)
    tracemalloc.start()
    shares = solve_supply_shares(
        ring % 2.0, np.ones(len(ring)), ring, np.roll(ring, 1), np.full(len(ring), 1e9)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shares == approx(0.5) and peak_bytes < 20e6


@pytest.mark.parametrize("dataset", ["small_dir", "awkward_dir"])
def test_flow_traced_shares_match_dense_solver_for_each_hour(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    generation_sql = f"""
        SELECT hour_start, zone, production_type, avg(generation_mw) AS mw
        FROM {common_sql.GENERATION} GROUP BY ALL HAVING mw > 0"""
    generation = run_sql(generation_sql, data_dir).to_pandas()
    flows = run_sql(
        f"FROM ({grid_sql.HOURLY_UTILISATION}) WHERE mean_flow_mw > 0", data_dir
    ).to_pandas()

    expected = {}
    for hour, hour_pdf in generation.groupby("hour_start"):
        total_mw = hour_pdf.groupby("zone").mw.sum()
        renewable_mw = (
            hour_pdf.mw.where(hour_pdf.production_type.isin(["wind", "solar"]), 0)
            .groupby(hour_pdf.zone)
            .sum()
        )
        inflows = flows[flows.hour_start == hour].pivot(
            index="to_zone", columns="from_zone", values="mean_flow_mw"
        )
        inflows = (
            inflows.reindex(index=total_mw.index, columns=total_mw.index)
            .fillna(0)
            .to_numpy()
        )
        traced_shares = np.linalg.solve(
            np.diag(total_mw + inflows.sum(axis=1)) - inflows, renewable_mw
        )
        expected |= {
            (zone, hour): approx(shares, abs=1e-12)
            for zone, *shares in zip(
                total_mw.index, renewable_mw / total_mw, traced_shares
            )
        }

    assert expected
    assert {
        (zone, hour): shares
        for zone, hour, *shares in records(grid.flow_traced_mix(spark, data_dir))
    } == expected


def test_graph_can_span_multiple_arrow_batches(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    assert_same_rows(
        grid.cheapest_reachable_zone(session, awkward_dir),
        run_sql(grid_sql.CHEAPEST_REACHABLE_ZONE, awkward_dir),
    )


def test_pair_scan_results_are_independent_of_tile_size(spark, medium_dir):
    data = MarketData(spark, medium_dir)
    assert_same_rows(
        scan_zone_pairs(data.prices, data.market, tile_zones=3),
        run_sql(spreads_sql.ZONE_PAIR_SCAN, medium_dir),
    )


def test_correlation_is_null_when_zone_price_is_constant_on_overlapping_days(
    spark, market
):
    def make_daily_series(*daily_prices):
        return [value for price in daily_prices for value in [price, *[...] * 95]]

    prices_df = make_prices_df(
        spark,
        FR=make_daily_series(0.1, 0.1, 0.1, 9.0),
        BE=make_daily_series(1.1, -0.9, 3.1),
        NL=make_daily_series(..., 1.0, 2.0),
    )
    assert records(scan_zone_pairs(prices_df, market, min_days=3)) == [
        ("BE", "FR", 3, approx(1), approx(5 / 3), None, True)
    ]
