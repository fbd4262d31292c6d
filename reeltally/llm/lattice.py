"""Subword segmentation lattices, with the forward-backward algorithm in log space.

See Kudo, "Subword Regularization" (2018).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from reeltally.llm import arrays


@dataclass(frozen=True)
class Trie:
    """Byte trie of pieces. Transition ``i``, keyed 256 * parent + byte, leads to node ``i + 1``."""

    steps: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Trie":
        nodes, transitions = {b"": 0}, []
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    transitions.append(
                        256 * nodes[piece[: length - 1]] + piece[length - 1]
                    )
                    nodes[piece[:length]] = len(nodes)
        node_to_piece = np.full(len(nodes), -1, np.int32)
        node_to_piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(pd.Index(transitions, dtype=np.int64), node_to_piece)


class Lattice:
    """Lattices for a batch of words. An n-byte word has n + 1 nodes and one edge per piece match.

    Edges are grouped into ``layers``, sorted by start offset within the word and then by length.
    No two edges in a layer share a node, so each layer is processed in one vectorized operation.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, trie: Trie):
        sizes = np.diff(offsets)
        byte_to_word = arrays.parent_indices(offsets)
        self.firsts, self.lasts = (
            x + np.arange(len(sizes)) for x in (offsets[:-1], offsets[1:])
        )
        self.nodes = len(data) + len(sizes)
        depth = arrays.concat_ranges(0, sizes)
        remaining = np.repeat(sizes, sizes) - depth

        sort_key = depth.astype(np.min_scalar_type(depth.max(initial=0)))
        start, node, length = np.argsort(sort_key, kind="stable"), 0, 1
        layers = {}
        while len(start):
            transition = 256 * node + data[start + length - 1].astype(np.int64)
            node = trie.steps.get_indexer(transition) + 1
            piece = trie.piece_at[node]
            match_start = start[piece >= 0]
            piece = piece[piece >= 0]
            source = match_start + byte_to_word[match_start]
            for lo, hi in pairwise(
                arrays.find_run_offsets(depth[match_start]).tolist()
            ):
                layers[depth[match_start[lo]], length] = source[lo:hi], piece[lo:hi]
            can_extend = (node > 0) & (remaining[start] > length)
            start, node, length = start[can_extend], node[can_extend], length + 1
        self.layers = [
            (length, *layers[depth, length]) for depth, length in sorted(layers)
        ]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths from the word's start to each node."""
        alpha = np.full(self.nodes, -np.inf)
        alpha[self.firsts] = 0
        for length, source, piece in self.layers:
            target = source + length
            alpha[target] = np.logaddexp(alpha[target], alpha[source] + weights[piece])
        return alpha

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over its segmentations."""
        return self.forward(weights)[self.lasts]

    def expected_uses(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        alpha = self.forward(weights)
        beta = np.full(self.nodes, -np.inf)
        beta[self.lasts] = np.log(counts) - alpha[self.lasts]
        expected_counts = np.zeros(len(weights))
        for length, source, piece in reversed(self.layers):
            suffix_score = beta[source + length] + weights[piece]
            beta[source] = np.logaddexp(beta[source], suffix_score)
            np.add.at(expected_counts, piece, np.exp(alpha[source] + suffix_score))
        return expected_counts
