"""Minimum-cost maximum flow, for networks with a few nodes per shard."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge with a maximum ``capacity`` and a ``cost`` per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc, pushing blocking flows along shortest paths until the sink is unreachable."""
    # In the residual graph, edge 2i is arc i and edge 2i + 1 is its reverse.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    out_edges = defaultdict(list)
    for edge in range(len(heads)):
        out_edges[heads[edge ^ 1]].append(edge)

    def find_admissible_edges() -> dict[Hashable, list[int]]:
        """Return the edges on minimum-cost paths from the source. Breaking ties by hop count prevents cycles."""
        dist, queue = {source: (0, 0)}, deque([source])

        def dist_via(edge: int) -> tuple[int, int]:
            cost, hops = dist[heads[edge ^ 1]]
            return cost + costs[edge], hops + 1

        queued = {source}
        while queue:
            queued.remove(node := queue.popleft())
            for edge in out_edges[node]:
                if residual[edge] and (
                    heads[edge] not in dist or dist_via(edge) < dist[heads[edge]]
                ):
                    dist[heads[edge]] = dist_via(edge)
                    if heads[edge] not in queued:
                        queued.add(heads[edge])
                        queue.append(heads[edge])
        return {
            node: [
                e
                for e in out_edges[node]
                if residual[e] and dist_via(e) == dist[heads[e]]
            ]
            for node in dist
        }

    while sink in (admissible := find_admissible_edges()):
        path: list[int] = []
        while admissible[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[edge] for edge in path)
                for edge in path:
                    residual[edge] -= bottleneck
                    residual[edge ^ 1] += bottleneck
                path.clear()
            elif not admissible[node]:
                admissible[heads[path.pop() ^ 1]].pop()
            elif residual[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()
    return residual[1::2]
