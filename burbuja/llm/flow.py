"""Minimum-cost flow solver for networks with one node per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    is_given: bool
    back: "_Arc | None" = None


def min_cost_max_flow(
    arcs: Iterable[tuple[Hashable, Hashable, int, int]],
    source: Hashable,
    sink: Hashable,
) -> list[tuple[list[Hashable], int]]:
    """Compute a minimum-cost maximum flow as (path, flow) pairs. Paths exclude ``source``.

    Each arc is a (tail, head, capacity, unit cost) tuple with a non-negative cost. Each phase
    saturates all shortest augmenting paths in the residual graph, so few phases are needed when
    there are few distinct costs.
    """
    graph = defaultdict(list)
    for tail, head, capacity, cost in arcs:
        arc = _Arc(head, capacity, cost, True)
        arc.back = _Arc(tail, 0, -cost, False, arc)
        graph[tail].append(arc)
        graph[head].append(arc.back)

    while sink in (distance := _shortest_distances(graph, source)):
        admissible_arcs = {
            node: [
                a
                for a in graph[node]
                if distance.get(a.head) == (cost + a.cost, n_arcs + 1)
            ]
            for node, (cost, n_arcs) in distance.items()
        }
        for path, flow in _iter_paths(
            admissible_arcs, source, sink, lambda arc: arc.room
        ):
            _augment_flow(path, flow)

    forward_arcs = {
        node: [arc for arc in out if arc.is_given] for node, out in graph.items()
    }
    path_flows = []
    for path, flow in _iter_paths(
        forward_arcs, source, sink, lambda arc: arc.back.room
    ):
        _augment_flow(path, -flow)
        path_flows.append(([arc.head for arc in path], flow))
    return path_flows


def _shortest_distances(
    graph: dict, source: Hashable
) -> dict[Hashable, tuple[int, int]]:
    """Return the minimum (cost, arc count) to each node reachable in the residual graph."""
    distance = {source: (0, 0)}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        cost, n_arcs = distance[node]
        for arc in graph[node]:
            candidate = (cost + arc.cost, n_arcs + 1)
            if arc.room and candidate < distance.get(arc.head, (math.inf, 0)):
                distance[arc.head] = candidate
                queue.append(arc.head)
    return distance


def _iter_paths(
    graph: dict, source: Hashable, sink: Hashable, get_capacity: Callable[[_Arc], int]
) -> Iterator[tuple[list[_Arc], int]]:
    """Yield source-to-sink paths in an acyclic graph, each with its bottleneck capacity.

    The caller must consume that capacity before requesting the next path.
    """
    unexplored = {node: deque(out) for node, out in graph.items()}
    path: list[_Arc] = []
    while unexplored[source]:
        node = path[-1].head if path else source
        if node == sink:
            yield path, min(map(get_capacity, path))
            path = []
        elif not unexplored[node]:
            unexplored[path.pop().back.head].popleft()
        elif get_capacity(unexplored[node][0]):
            path.append(unexplored[node][0])
        else:
            unexplored[node].popleft()


def _augment_flow(path: list[_Arc], flow: int) -> None:
    for arc in path:
        arc.room -= flow
        arc.back.room += flow
