"""Plan byte transfers between shards as a minimum-cost flow problem, using a few arcs per shard."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

# A move costs more than the cross-zone penalty, so the plan minimizes bytes moved first and cross-zone bytes second.
_MOVE_COST, _ZONE_CHANGE_COST = 2, 1

Graph = dict[Hashable, dict[Hashable, int]]


class Transfer(NamedTuple):
    old: int
    new: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Assign the old shards' bytes to new shards 0, 1, ... with the given capacities. Unmoved bytes are listed too.

    Each new shard replaces the old shard with the same number. `zones` optionally maps shards to locations, e.g. racks.
    """
    total, zones = sum(sizes.values()), zones or {}
    if min(capacities, default=-1) < 0 or sum(capacities) < total:
        raise ValueError(f"capacities must not be negative and must hold {total} bytes")
    arcs = {}
    for shard, size in sorted(sizes.items()):
        zone = zones.get(shard)
        arcs["source", ("old", shard)] = size, 0
        arcs[("old", shard), ("new", shard)] = size, 0
        arcs[("old", shard), ("leaving", zone)] = size, _MOVE_COST
        arcs[("leaving", zone), ("arriving", zone)] = total, 0
        arcs[("leaving", zone), "between zones"] = total, _ZONE_CHANGE_COST
    for shard, capacity in enumerate(capacities):
        arcs["between zones", ("arriving", zones.get(shard))] = total, 0
        arcs[("arriving", zones.get(shard)), ("new", shard)] = capacity, 0
        arcs[("new", shard), "sink"] = capacity, 0
    return sorted(
        Transfer(path[1][1], path[-2][1], size)
        for path, size in _decompose_flow(_min_cost_max_flow(arcs))
    )


def _min_cost_max_flow(
    arcs: Mapping[tuple[Hashable, Hashable], tuple[int, int]],
) -> Graph:
    """Compute the minimum-cost maximum flow over (capacity, cost) arcs by repeatedly saturating the shortest paths."""
    residual = defaultdict(dict)
    costs = defaultdict(dict)
    for (tail, head), (capacity, cost) in arcs.items():
        residual[tail][head], residual[head][tail] = capacity, 0
        costs[tail][head], costs[head][tail] = cost, -cost
    while paths := list(_decompose_flow(_shortest_path_arcs(residual, costs))):
        for path, amount in paths:
            for tail, head in pairwise(path):
                residual[tail][head] -= amount
                residual[head][tail] += amount
    flow = defaultdict(dict)
    for tail, head in arcs:
        if residual[head][tail]:
            flow[tail][head] = residual[head][tail]
    return flow


def _shortest_path_arcs(residual: Graph, costs: Graph) -> Graph:
    """Find the residual arcs on shortest paths from the source using Bellman-Ford.

    Breaking ties by hop count keeps the result acyclic.
    """

    def distance_via(tail: Hashable, head: Hashable) -> tuple[int, int]:
        return distance[tail][0] + costs[tail][head], distance[tail][1] + 1

    distance = {"source": (0, 0)}
    queue = deque(["source"])
    while queue:
        tail = queue.popleft()
        for head, capacity in residual[tail].items():
            if capacity and (
                head not in distance or distance_via(tail, head) < distance[head]
            ):
                distance[head] = distance_via(tail, head)
                queue.append(head)
    return {
        tail: {
            head: capacity
            for head, capacity in residual[tail].items()
            if capacity and distance_via(tail, head) == distance[head]
        }
        for tail in distance
    }


def _decompose_flow(flow: Graph) -> Iterator[tuple[list[Hashable], int]]:
    """Yield source-to-sink paths and their flow, subtracting each from the acyclic graph in place until none remain."""
    path = ["source"]
    while path:
        if path[-1] == "sink":
            bottleneck = min(flow[tail][head] for tail, head in pairwise(path))
            for tail, head in pairwise(path):
                flow[tail][head] -= bottleneck
                if not flow[tail][head]:
                    del flow[tail][head]
            yield path, bottleneck
            path = ["source"]
        elif flow.get(path[-1]):
            path.append(next(iter(flow[path[-1]])))
        elif (dead_end := path.pop()) != "source":
            del flow[path[-1]][dead_end]
