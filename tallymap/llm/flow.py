"""Min-cost max-flow solver that allocates supplies to quotas on the small graph summarising a corpus."""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise
from operator import itemgetter


def route(
    source_arcs: Sequence[tuple[float, Hashable, int]],
    outlets: Mapping[Hashable, Sequence[Hashable]],
    quotas: Mapping[Hashable, int],
) -> dict[tuple[Hashable, Hashable], int]:
    """Compute a minimum-cost maximum flow and return the flow on each (supply, outlet) arc.

    Each ``(unit cost, supply, capacity)`` in ``source_arcs`` is an arc from the source to a supply node; parallel
    arcs of increasing cost model a convex cost. Arcs from supplies to their ``outlets`` have zero cost and
    unlimited capacity, and each outlet's capacity to the sink is its quota.

    Uses the successive shortest path algorithm. Only a path's first arc has a cost, so the shortest
    augmenting path starts with the cheapest source arc that can still reach an unfilled quota.
    """
    network = _ResidualNetwork(outlets, quotas)
    for _, supply, capacity in sorted(source_arcs, key=itemgetter(0)):
        while capacity and (path := network.augmenting_path(supply)):
            capacity -= network.send(path, capacity)
    return {arc: flow for arc, flow in network.flow.items() if flow}


class _ResidualNetwork:
    """Residual graph over the outlets only, so that search cost is independent of the number of supplies.

    There is an edge from one outlet to another if a supply's flow to the first can be rerouted to the second.
    """

    def __init__(
        self,
        outlets: Mapping[Hashable, Sequence[Hashable]],
        quotas: Mapping[Hashable, int],
    ):
        self.flow = Counter()
        self._outlets = outlets
        self._room = Counter(quotas)
        self._movers = defaultdict(lambda: defaultdict(dict))
        # Outlets that cannot reach an unfilled quota. Later augmentations never change this.
        self._exhausted = set()

    def augmenting_path(self, supply: Hashable) -> list[tuple] | None:
        """Return the arcs of a path from ``supply`` to an unfilled quota, or None if there is no such path.

        Each arc after the first reroutes its supply's flow away from the previous outlet.
        """
        paths = {
            outlet: [(supply, outlet)]
            for outlet in self._outlets[supply]
            if outlet not in self._exhausted
        }
        if direct_path := next(
            (path for outlet, path in paths.items() if self._room[outlet] > 0), None
        ):
            return direct_path
        queue = deque(paths)
        while queue:
            saturated_outlet = queue.popleft()
            for outlet, reroutable_supplies in self._movers[saturated_outlet].items():
                if (
                    reroutable_supplies
                    and outlet not in paths
                    and outlet not in self._exhausted
                ):
                    paths[outlet] = [
                        *paths[saturated_outlet],
                        (next(reversed(reroutable_supplies)), outlet),
                    ]
                    if self._room[outlet] > 0:
                        return paths[outlet]
                    queue.append(outlet)
        self._exhausted.update(paths)
        return None

    def send(self, path: list[tuple], amount: int) -> int:
        """Push up to ``amount`` units of flow along ``path`` and return the amount pushed."""
        reverse_arcs = [
            (rerouted_supply, outlet)
            for (_, outlet), (rerouted_supply, _) in pairwise(path)
        ]
        _, last_outlet = path[-1]
        bottleneck = min(
            amount, self._room[last_outlet], *(self.flow[arc] for arc in reverse_arcs)
        )
        self._room[last_outlet] -= bottleneck
        for arcs, delta in ((path, bottleneck), (reverse_arcs, -bottleneck)):
            for supply, outlet in arcs:
                self._change(supply, outlet, delta)
        return bottleneck

    def _change(self, supply: Hashable, outlet: Hashable, delta: int) -> None:
        had_flow = self.flow[supply, outlet] > 0
        self.flow[supply, outlet] += delta
        if not had_flow:
            for other_outlet in self._outlets[supply]:
                self._movers[outlet][other_outlet][supply] = None
        elif not self.flow[supply, outlet]:
            for other_outlet in self._outlets[supply]:
                del self._movers[outlet][other_outlet][supply]
