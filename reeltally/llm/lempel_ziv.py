"""Relative Lempel-Ziv parsing of passages against a reference block built by concatenating them.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes" (2010).
"""

import numpy as np

from reeltally.llm import arrays

Factors = tuple[np.ndarray, np.ndarray, np.ndarray]


class ReferenceBlock:
    """Concatenated passages of word IDs, indexed by a suffix array.

    Each passage ends with a unique sentinel so that matches cannot cross passage boundaries.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        count = len(offsets) - 1
        self.symbols = np.insert(
            words.astype(np.int64) + count, offsets[1:], np.arange(count)
        )
        self.starts = offsets[:-1] + np.arange(count)
        self.ends = offsets[1:] + np.arange(count)
        self.suffixes, self.ranks = _build_suffix_array(self.symbols)

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        match_lengths = np.zeros(len(positions), np.int64)
        for direction in (-1, 1):
            neighbours = self.suffixes.take(
                self.ranks[positions] + direction, mode="wrap"
            )
            active, length = np.arange(len(positions)), 0
            while len(active):
                match_lengths[active] = np.maximum(match_lengths[active], length)
                query_pos = positions[active] + length
                neighbour_pos = neighbours[active] + length
                active = active[self.symbols[query_pos] == self.symbols[neighbour_pos]]
                length += 1
        return match_lengths

    def parse(self) -> Factors:
        """Greedily factorize all passages and return each factor's passage index, start and end.

        Each factor is the longest match starting where the previous factor ended, or a single word
        if there is no match.
        """
        passages = np.flatnonzero(self.starts < self.ends)
        cursor = self.starts[passages]
        factors = [np.zeros((3, 0), np.int64)]
        while len(passages):
            end = cursor + np.maximum(self.longest_matches(cursor), 1)
            passage_start = self.starts[passages]
            factors.append(
                np.stack([passages, cursor - passage_start, end - passage_start])
            )
            unfinished = end < self.ends[passages]
            passages = passages[unfinished]
            cursor = end[unfinished]
        return tuple(np.hstack(factors))

    def repeats(self, min_length: int) -> Factors:
        """Return (passage, start, end) spans covering all repeats of at least ``min_length`` words.

        The result combines sufficiently long factors with matches found by probing factor
        boundaries. Probing is needed because the greedy parse splits a repeat that starts within
        the last ``min_length`` words of a factor and extends past its end.
        """
        passage, start, end = self.parse()
        passage_start = self.starts[passage]
        first_probe = np.maximum(start + 1, end - min_length + 1)
        last_probe = np.minimum(
            end - 1, self.ends[passage] - passage_start - min_length
        )
        num_probes = np.maximum(last_probe - first_probe + 1, 0)
        probe_passage = np.repeat(passage, num_probes)
        probe_start = arrays.concat_ranges(first_probe, num_probes)
        probe_end = probe_start + self.longest_matches(
            self.starts[probe_passage] + probe_start
        )
        spans = np.hstack(
            [[passage, start, end], [probe_passage, probe_start, probe_end]]
        )
        return tuple(spans[:, spans[2] - spans[1] >= min_length])


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse (the rank of each suffix) by prefix doubling.

    Each round re-sorts only the suffixes that are still tied. The last symbol must be unique.
    """
    suffixes = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    tied = suffixes.copy()
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        run_offsets = arrays.find_run_offsets(keys[order])
        run_lengths = np.diff(run_offsets)
        ranks[suffixes[tied]] = np.repeat(tied[run_offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = (
            ranks[suffixes[tied]] * len(symbols) + ranks[suffixes[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffixes, ranks
