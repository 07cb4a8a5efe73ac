"""Allocate a mix's token budget across sources and their overlapping subsets, using only aggregate counts."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction

# A membership pattern: the set of sources that a document belongs to.
Pattern = tuple[Hashable, ...]

# The number of per-token cost increments in each epoch over a pattern.
STEPS_PER_EPOCH = 8


def allocate_budget(
    budget: Fraction, weights: Mapping[Hashable, float], limits: Mapping[Hashable, int]
) -> dict:
    """Allocate a budget by weight, capping each share at its limit and redistributing the excess by weight."""
    shares = dict.fromkeys(limits, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        shares[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(limits[source]),
        )
        budget = budget - shares[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return shares


def solve_token_flows(
    sizes: Mapping[Pattern, int], quotas: Mapping[Hashable, int], max_epochs: int
) -> dict[Hashable, dict]:
    """Return each source's token count per pattern by solving a min-cost max-flow problem that penalises repetition.

    A pattern can supply any of its sources, and each step through its tokens costs more than the previous one.
    There are no other costs, so successive shortest paths reduces to adding each step's capacity in order and
    augmenting until no path remains. A path may reassign earlier flow to another source, but never reduces the total
    that a pattern supplies.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        supply = {pattern: _step_size(size, step) for pattern, size in sizes.items()}
        while supply:
            supply = network.fill_shortest_paths(supply)
    flows = network.flows.items()
    return {
        source: {pattern: flow for pattern, flow in source_flows.items() if flow}
        for source, source_flows in flows
    }


def _step_size(size: int, step: int) -> int:
    return size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH


class _FlowNetwork:
    """A bipartite flow network, where ``flows[source][pattern]`` is the number of tokens a pattern supplies to a source.

    One breadth-first search finds the shortest paths for all patterns (Dinitz, 1970), and is repeated only once they
    are saturated. Runtime therefore scales with memberships times path length, not quadratically in the pattern count.
    """

    def __init__(self, patterns: Iterable[Pattern], quotas: Mapping[Hashable, int]):
        self.flows = {source: {} for source in quotas}
        self._lacking = dict(quotas)
        for pattern in patterns:
            for source in pattern:
                self.flows[source][pattern] = 0

    def fill_shortest_paths(self, supply: Mapping[Pattern, int]) -> dict[Pattern, int]:
        """Push supply to unmet quotas along shortest paths, and return the remainder that a longer path may still carry."""
        pattern_edges, source_edges = self._next_steps()
        remaining_supply = {}
        for pattern, tokens in supply.items():
            if pattern in pattern_edges:
                while tokens and (
                    path := self._path(pattern, pattern_edges, source_edges)
                ):
                    tokens -= self._augment(
                        path, [pattern_edges[node][-1] for node in path], tokens
                    )
                if tokens:
                    remaining_supply[pattern] = tokens
        return remaining_supply

    def _next_steps(self) -> tuple[dict, dict]:
        """Build the level graph towards unmet quotas: pattern-to-source edges and residual source-to-pattern edges."""
        pattern_edges, source_edges = {}, {}
        source_frontier = {
            source: [] for source, tokens in self._lacking.items() if tokens
        }
        while source_frontier:
            source_edges |= source_frontier
            pattern_frontier = defaultdict(list)
            for source in source_frontier:
                for pattern in self.flows[source]:
                    if pattern not in pattern_edges:
                        pattern_frontier[pattern].append(source)
            pattern_edges |= pattern_frontier
            source_frontier = defaultdict(list)
            for pattern in pattern_frontier:
                for source in pattern:
                    if source not in source_edges and self.flows[source][pattern]:
                        source_frontier[source].append(pattern)
        return pattern_edges, source_edges

    def _path(
        self, pattern: Pattern, pattern_edges: dict, source_edges: dict
    ) -> list[Pattern]:
        """Return the patterns on an augmenting path, following each node's last edge. Prunes dead ends in place."""
        path = [pattern]
        while path:
            if not (sources := pattern_edges[path[-1]]):
                path.pop()
            elif self._lacking[source := sources[-1]]:
                break
            elif not (next_patterns := source_edges[source]):
                sources.pop()
            elif (
                self.flows[source][next_patterns[-1]]
                and pattern_edges[next_patterns[-1]]
            ):
                path.append(next_patterns[-1])
            else:
                next_patterns.pop()
        return path

    def _augment(
        self, path: list[Pattern], sources: list[Hashable], tokens: int
    ) -> int:
        """Push up to ``tokens`` along the path, limited by its bottleneck capacity, and return the amount pushed."""
        reverse_edges = list(zip(sources, path[1:]))
        amount = min(
            tokens,
            self._lacking[sources[-1]],
            *[self.flows[source][pattern] for source, pattern in reverse_edges],
        )
        for source, pattern in reverse_edges:
            self.flows[source][pattern] -= amount
        for source, pattern in zip(sources, path):
            self.flows[source][pattern] += amount
        self._lacking[sources[-1]] -= amount
        return amount
