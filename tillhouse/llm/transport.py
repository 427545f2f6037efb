"""Minimum-cost flow from suppliers to receivers, using successive shortest paths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the supplier-to-receiver flow matrix that routes all supply at minimum total cost.

    ``costs[i, j]`` is the non-negative integer cost per unit from supplier ``i`` to receiver ``j``.
    """
    remaining_supply = np.array(supplies, np.int64)
    remaining_capacity = np.array(capacities, np.int64)
    if remaining_supply.sum() > remaining_capacity.sum():
        raise ValueError(
            f"the capacities hold {remaining_capacity.sum()} of {remaining_supply.sum()}"
        )
    if (
        costs.shape != (len(remaining_supply), len(remaining_capacity))
        or costs.dtype.kind not in "iu"
        or (costs < 0).any()
    ):
        raise ValueError(
            "costs must hold a whole, non-negative number for each supplier and receiver"
        )
    flow = np.zeros(costs.shape, np.int64)

    def augment(suppliers: list[int], receivers: list[int]) -> None:
        """Push flow along an augmenting path. Each supplier after the first reduces its flow to the previous receiver."""
        amount = min(
            remaining_supply[suppliers[0]],
            remaining_capacity[receivers[-1]],
            *flow[suppliers[1:], receivers[:-1]],
        )
        flow[suppliers, receivers] += amount
        flow[suppliers[1:], receivers[:-1]] -= amount
        remaining_supply[suppliers[0]] -= amount
        remaining_capacity[receivers[-1]] -= amount

    for supplier, receiver in np.argwhere(costs == 0):
        augment([supplier], [receiver])
    while remaining_supply.any():
        augment(
            *_shortest_path(flow, costs, remaining_supply > 0, remaining_capacity > 0)
        )
    return flow


def _shortest_path(
    flow: np.ndarray,
    costs: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Return the suppliers and receivers on the cheapest augmenting path, using Bellman-Ford."""
    supplier_dist = np.where(has_supply, 0, np.inf)
    receiver_dist = np.full(len(has_capacity), np.inf)
    supplier_pred = np.full(len(has_supply), -1)
    receiver_pred = np.full(len(has_capacity), -1)
    improved = has_supply
    while improved.any():
        forward = supplier_dist[:, None] + costs
        improved = forward.min(0) < receiver_dist
        receiver_dist[improved], receiver_pred[improved] = (
            forward.min(0)[improved],
            forward.argmin(0)[improved],
        )
        backward = np.where(flow > 0, receiver_dist - costs, np.inf)
        improved = backward.min(1) < supplier_dist
        supplier_dist[improved], supplier_pred[improved] = (
            backward.min(1)[improved],
            backward.argmin(1)[improved],
        )
    suppliers, receivers = [], []
    receiver = np.where(has_capacity, receiver_dist, np.inf).argmin()
    while receiver >= 0:
        receivers.append(receiver)
        suppliers.append(receiver_pred[receiver])
        receiver = supplier_pred[suppliers[-1]]
    return suppliers[::-1], receivers[::-1]
