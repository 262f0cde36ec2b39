"""A minimum-cost flow solver for the transportation problem."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow matrix for the integer unit costs ``costs[source, target]``.

    All supply is routed without exceeding any capacity. Uses successive shortest paths, which may
    cancel earlier flow. Path costs never decrease, so after each augmentation all direct edges of
    the same cost are saturated at once. If all costs are equal, a single search is enough.
    """
    supply = np.array(supplies, np.int64)
    capacity = np.array(capacities, np.int64)
    if supply.sum() > capacity.sum():
        raise ValueError(
            f"the capacities hold {capacity.sum()} of {supply.sum()} units"
        )
    if min(supply.min(initial=0), capacity.min(initial=0), costs.min(initial=0)) < 0:
        raise ValueError("supplies, capacities and costs must not be negative")
    flow = np.zeros(costs.shape, np.int64)

    def saturate_direct_edges(cost: int) -> None:
        for source in np.flatnonzero(supply):
            available = np.where(costs[source] == cost, capacity, 0)
            amounts = np.diff(
                np.minimum(np.cumsum(available), supply[source]), prepend=0
            )
            flow[source] += amounts
            capacity[:] -= amounts
            supply[source] -= amounts.sum()

    saturate_direct_edges(0)
    while supply.any():
        sources, targets = _shortest_augmenting_path(
            flow, costs, supply > 0, capacity > 0
        )
        reverse_edges = sources[:-1], targets[1:]
        bottleneck = min(
            supply[sources[-1]], capacity[targets[0]], *flow[reverse_edges]
        )
        flow[sources, targets] += bottleneck
        flow[reverse_edges] -= bottleneck
        supply[sources[-1]] -= bottleneck
        capacity[targets[0]] -= bottleneck
        saturate_direct_edges(
            costs[sources, targets].sum() - costs[reverse_edges].sum()
        )
    return flow


def _shortest_augmenting_path(
    flow: np.ndarray,
    costs: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Return the forward edges (sources, targets) of the cheapest augmenting path, in reverse order.

    Runs Bellman-Ford on the residual graph, where existing flow adds a reverse edge with negated cost.
    """
    source_dist = np.where(has_supply, 0.0, np.inf)
    target_dist = np.full(len(has_capacity), np.inf)
    source_pred = np.full(len(has_supply), -1)
    target_pred = np.full(len(has_capacity), -1)
    flow_sources, flow_targets = np.nonzero(flow)
    frontier = np.flatnonzero(has_supply)
    while len(frontier):
        forward_dist = source_dist[frontier, None] + costs[frontier]
        improved = forward_dist.min(axis=0) < target_dist
        target_dist[improved] = forward_dist.min(axis=0)[improved]
        target_pred[improved] = frontier[forward_dist.argmin(axis=0)][improved]

        reverse_dist = target_dist[flow_targets] - costs[flow_sources, flow_targets]
        relaxed = np.flatnonzero(reverse_dist < source_dist[flow_sources])
        relaxed = relaxed[np.argsort(reverse_dist[relaxed], kind="stable")]
        frontier, best = np.unique(flow_sources[relaxed], return_index=True)
        source_dist[frontier], source_pred[frontier] = (
            reverse_dist[relaxed[best]],
            flow_targets[relaxed[best]],
        )

    sources, targets = [], []
    target = int(np.where(has_capacity, target_dist, np.inf).argmin())
    while target >= 0:
        targets.append(target)
        sources.append(int(target_pred[target]))
        target = int(source_pred[sources[-1]])
    return sources, targets
