"""Source quota allocation using min-cost flow over pools of text shared between sources.

The network has one node per membership pattern and one per source, so its size does not depend on
the number of documents. Words flow from a pattern to any of its sources. A second pass over a
pattern's texts costs more than the first, and the cost rises each time the pass count doubles.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple


class Pool(NamedTuple):
    """A membership pattern's deduplicated word count and per-source allocation limits."""

    size: int
    limits: Mapping[Hashable, int]


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Hashable, float], caps: Mapping[Hashable, int]
) -> dict[Hashable, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the other keys."""
    shares = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        key: Fraction(weights[key]) for key in caps if weights.get(key, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for key in sorted(
        positive_weights, key=lambda key: caps[key] / positive_weights[key]
    ):
        shares[key] = min(
            Fraction(caps[key]), total * positive_weights[key] / remaining_weight
        )
        total = total - shares[key]
        remaining_weight = remaining_weight - positive_weights[key]
    return shares


def route_quotas(pools: Sequence[Pool], quotas: Mapping[Hashable, int]) -> list[dict]:
    """Return the number of words each pool allocates to each source in a min-cost max-flow.

    Only the arcs that supply the pools have a cost, so the cost of a shortest augmenting path is
    that of its first arc. The successive shortest path algorithm therefore reduces to adding supply
    capacity one cost tier at a time and pushing the maximum flow after each.
    """
    supply, sink = 0, 1
    node_by_source = {
        source: node for node, source in enumerate(quotas, 2 + len(pools))
    }
    network = _ResidualNetwork()
    for source, quota in quotas.items():
        network.add_arc(node_by_source[source], sink, quota)
    supply_arcs = [
        network.add_arc(supply, node, 0) for node in range(2, 2 + len(pools))
    ]
    allocation_arcs = [
        {
            source: network.add_arc(node, node_by_source[source], limit)
            for source, limit in limits.items()
        }
        for node, (_, limits) in enumerate(pools, 2)
    ]
    max_passes = max(
        (sum(p.limits.values()) / p.size for p in pools if p.size), default=0
    )
    passes, remaining_quota = 0, sum(quotas.values())
    while remaining_quota and passes < max_passes:
        tier_passes = max(passes, 1)
        for arc, pool in zip(supply_arcs, pools):
            network.room[arc] += tier_passes * pool.size
        passes += tier_passes
        remaining_quota -= network.push_all(supply, sink)
    return [
        {source: network.flow(arc) for source, arc in arcs.items()}
        for arcs in allocation_arcs
    ]


class _ResidualNetwork:
    """A residual network for Dinic's algorithm.

    ``room`` holds each arc's residual capacity. The reverse of an arc is ``arc ^ 1``.
    """

    def __init__(self) -> None:
        self.room: list[int] = []
        self._heads: list[int] = []
        self._leaving: dict[int, list[int]] = defaultdict(list)

    def add_arc(self, tail: int, head: int, capacity: int) -> int:
        arc = len(self.room)
        self.room += [capacity, 0]
        self._heads += [head, tail]
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc ^ 1)
        return arc

    def flow(self, arc: int) -> int:
        return self.room[arc ^ 1]

    def push_all(self, source: int, sink: int) -> int:
        """Push flow until no augmenting path remains, and return the total flow added."""
        total_flow = 0
        while added_flow := self._blocking_flow(
            self._shortest_path_arcs(source), source, sink
        ):
            total_flow += added_flow
        return total_flow

    def _shortest_path_arcs(self, source: int) -> dict[int, list[int]]:
        depth = {source: 0}
        queue = deque([source])
        level_graph = defaultdict(list)
        while queue:
            node = queue.popleft()
            for arc in (arc for arc in self._leaving[node] if self.room[arc]):
                head = self._heads[arc]
                if head not in depth:
                    depth[head] = depth[node] + 1
                    queue.append(head)
                if depth[head] == depth[node] + 1:
                    level_graph[node].append(arc)
        return level_graph

    def _blocking_flow(
        self, level_graph: dict[int, list[int]], source: int, sink: int
    ) -> int:
        total_flow, path = 0, []
        while level_graph[source]:
            node = self._heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self.room[arc] for arc in path)
                for arc in path:
                    self.room[arc] -= bottleneck
                    self.room[arc ^ 1] += bottleneck
                total_flow, path = total_flow + bottleneck, []
            elif not level_graph[node]:
                level_graph[self._heads[path.pop() ^ 1]].pop()
            elif self.room[level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()
        return total_flow
