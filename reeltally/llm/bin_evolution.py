"""A single island of an island-model grouping genetic algorithm for bin packing.

The genes are whole bins, as in Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing"
(1996). A packing is an array mapping each item to its bin; bin indices are contiguous from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_MAX_INJECTED_BINS = 6
_MUTATED_BINS = 3
# Scale of the noise applied to the item order to diversify the initial population.
_ORDER_NOISE = 0.3


@dataclass(frozen=True)
class Island:
    """Item lengths in descending order, the bin capacity, and the RNG used to evolve packings."""

    lengths: np.ndarray
    capacity: int
    chance: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population, starting with a best-fit decreasing packing.

        Unless that packing is optimal, add best-fit packings with randomly perturbed item orders.
        """
        unassigned = np.full(len(self.lengths), -1)
        population = [self._best_fit(unassigned, np.arange(len(self.lengths)))]
        while len(population) < population_size and not self.is_optimal(population[0]):
            noise = self.chance.normal(
                1, _ORDER_NOISE * self.chance.random(), len(self.lengths)
            )
            population.append(
                self._best_fit(unassigned, np.argsort(-self.lengths * noise))
            )
        return population

    def evolve(
        self, population: list[np.ndarray], num_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the population sorted from best to worst.

        Each child replaces the worst packing if its cost is lower and not already present.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_children):
            costs = sorted(packings_by_cost)
            if self.is_optimal(packings_by_cost[costs[0]]):
                break
            *tournament, donor_rank = self.chance.integers(len(costs), size=3)
            child = self.crossover(
                packings_by_cost[costs[min(tournament)]],
                packings_by_cost[costs[donor_rank]],
            )
            packings_by_cost[self.cost(child)] = child
            if len(packings_by_cost) > len(population):
                del packings_by_cost[max(packings_by_cost)]
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting a sample of the donor's well-filled bins into the receiver.

        Receiver bins that now contain duplicate items are removed, along with a few underfilled
        bins as a mutation step. Displaced items are reinserted using best-fit decreasing.
        """
        waste = self.capacity - self.loads(receiver)
        donor_loads = self.loads(donor)
        # Favor donor bins whose items are in receiver bins with more unused capacity.
        gain = np.bincount(donor, waste[receiver]) * (
            donor_loads >= np.median(donor_loads)
        )
        injected = self._draw(gain, self.chance.integers(1, _MAX_INJECTED_BINS + 1))[
            donor
        ]
        removed = self._draw(waste, self.chance.integers(_MUTATED_BINS + 1))
        removed[receiver[injected]] = True
        displaced = removed[receiver] & ~injected
        child = np.where(
            injected, len(waste) + donor, np.where(displaced, -1, receiver)
        )
        return self._best_fit(child, np.flatnonzero(displaced))

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin, ignoring unassigned items (bin -1)."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that favors fewer bins.

        Ties favor more uneven loads, which are closer to emptying a bin.
        """
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the packing reaches the lower bound on the number of bins.

        The bound is based on the total length and the number of items larger than half a bin.
        """
        length_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() < max(
            length_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of up to ``count`` indices chosen by weighted sampling with replacement."""
        mask = np.zeros(len(weights) + 1, bool)
        cum_weights = np.cumsum(weights)
        mask[
            np.searchsorted(
                cum_weights, self.chance.random(count) * cum_weights[-1], "right"
            )
        ] = True
        return mask[:-1]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin it fits in, opening a new bin if there is none."""
        loads = self.loads(packing)
        lengths = self.lengths[items].tolist()
        min_length = min(lengths, default=self.capacity)
        usable_bins = np.flatnonzero(
            (loads > 0) & (loads <= self.capacity - min_length)
        )
        open_bins = sorted(
            zip((self.capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        num_bins, assignments = len(loads), []
        for length in lengths:
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if free_space - length >= min_length:
                insort(open_bins, (free_space - length, bin_id))
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
