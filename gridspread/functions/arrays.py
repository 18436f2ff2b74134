"""NumPy routines that run on executors, for computations that SQL cannot express in one pass.

Graphs are edge lists in parallel arrays: edge ``i`` goes from node ``src[i]`` to ``dst[i]``.
"""

import heapq
import sys
from collections import Counter

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIX_TOLERANCE = 1e-14
_MIX_MAX_ITERATIONS = 500


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, treating edges as undirected."""
    roots = np.arange(n_nodes)
    while True:
        src_roots, dst_roots = roots[src], roots[dst]
        if (src_roots == dst_roots).all():
            return roots
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]


def find_cheapest_origins(
    costs: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, return the lowest-cost node that can reach it (including itself) and the hop count.

    Ties are broken by shortest path, then by smallest node id.
    """
    origins = np.arange(len(costs))
    hops = np.zeros(len(costs), dtype=np.int32)
    changed = np.ones(len(costs), dtype=bool)
    while (is_active := changed[src]).any():
        active_src = src[is_active]
        targets = np.unique(dst[is_active])
        candidate_nodes = np.concatenate([targets, dst[is_active]])
        candidate_origins = np.concatenate([origins[targets], origins[active_src]])
        candidate_hops = np.concatenate([hops[targets], hops[active_src] + 1])
        sort_order = np.lexsort(
            (
                candidate_origins,
                candidate_hops,
                costs[candidate_origins],
                candidate_nodes,
            )
        )
        best_idx = sort_order[np.searchsorted(candidate_nodes[sort_order], targets)]
        changed[:] = False
        changed[targets] = best_idx >= len(targets)
        origins[targets], hops[targets] = (
            candidate_origins[best_idx],
            candidate_hops[best_idx],
        )
    return origins, hops


def solve_supply_shares(
    tracked_generation: np.ndarray,
    total_generation: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    flows: np.ndarray,
) -> np.ndarray:
    """Return the tracked generation's share of each node's supply, mixing generation and inflows proportionally.

    Each iteration traces supply one edge further upstream. If strong cycles prevent convergence,
    the equations for only the unconverged nodes are solved by sparse elimination.
    """
    n_nodes = len(total_generation)
    supply = total_generation + np.bincount(dst, flows, n_nodes)
    weights = flows / supply[dst]
    local_shares = tracked_generation / supply
    shares, residual = local_shares, np.ones(n_nodes)
    for _ in range(_MIX_MAX_ITERATIONS):
        shares = local_shares + np.bincount(dst, weights * shares[src], n_nodes)
        residual = np.bincount(dst, weights * residual[src], n_nodes)
        if not (residual > _MIX_TOLERANCE).any():
            return shares

    unconverged = residual > _MIX_TOLERANCE
    converged_flows = flows * ~unconverged[src]
    in_subgraph = unconverged[src] & unconverged[dst]
    subgraph_ids = unconverged.cumsum() - 1
    shares[unconverged] = _solve_shares_by_elimination(
        (tracked_generation + np.bincount(dst, converged_flows * shares[src], n_nodes))[
            unconverged
        ].tolist(),
        (total_generation + np.bincount(dst, converged_flows, n_nodes))[
            unconverged
        ].tolist(),
        zip(
            subgraph_ids[src[in_subgraph]].tolist(),
            subgraph_ids[dst[in_subgraph]].tolist(),
            flows[in_subgraph].tolist(),
        ),
    )
    return shares


def _solve_shares_by_elimination(
    tracked_generation: list[float], total_generation: list[float], edges
) -> list[float]:
    """Solve for shares by eliminating nodes, least connected first, and redistributing their supply to successors.

    Storage is sparse and there is no subtraction, so the result is numerically stable even with strong cycles.
    """
    inflows = [Counter() for _ in tracked_generation]
    successors = [set() for _ in tracked_generation]

    def add_edge(src: int, dst: int, flow: float) -> None:
        if src != dst:
            inflows[dst][src] += flow
            successors[src].add(dst)

    def get_priority(node: int) -> tuple[int, int]:
        return len(inflows[node]) * len(successors[node]), node

    for edge in edges:
        add_edge(*edge)
    heap = sorted(map(get_priority, range(len(tracked_generation))))
    supplies = {}
    while heap:
        cost, node = heapq.heappop(heap)
        if get_priority(node) > (cost, node):
            heapq.heappush(heap, get_priority(node))
            continue
        supplies[node] = total_generation[node] + inflows[node].total()
        for src in inflows[node]:
            successors[src].remove(node)
        for dst in successors[node]:
            fraction = inflows[dst].pop(node) / supplies[node]
            tracked_generation[dst] += fraction * tracked_generation[node]
            total_generation[dst] += fraction * total_generation[node]
            for src, flow in inflows[node].items():
                add_edge(src, dst, fraction * flow)

    shares = [0.0] * len(tracked_generation)
    for node, supply in reversed(supplies.items()):
        shares[node] = (
            tracked_generation[node]
            + sum(flow * shares[src] for src, flow in inflows[node].items())
        ) / supply
    return shares


def compare_series(
    series: np.ndarray, others: np.ndarray, min_variation: float
) -> tuple[np.ndarray, ...]:
    """Return the mean difference, mean absolute difference and correlation of ``series`` with each row of ``others``.

    NaNs are excluded pairwise, and each row needs at least one valid pair. Correlation is NaN if either side is constant.
    """
    difference = series - others
    is_valid = ~np.isnan(difference)

    def demean(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.where(is_valid, values, np.nan)
        has_variation = (
            np.nanmax(values, axis=1) - np.nanmin(values, axis=1) >= min_variation
        )
        deviations = np.where(
            is_valid, values - values.mean(axis=1, where=is_valid, keepdims=True), 0.0
        )
        return deviations, np.where(
            has_variation, np.linalg.norm(deviations, axis=1), np.nan
        )

    (left, left_norm), (right, right_norm) = demean(series), demean(others)
    correlation = np.clip(
        (left * right).sum(axis=1) / (left_norm * right_norm), -1.0, 1.0
    )
    return (
        difference.mean(axis=1, where=is_valid),
        np.abs(difference).mean(axis=1, where=is_valid),
        correlation,
    )
