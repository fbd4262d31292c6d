"""Whitespace tokenization: words are delimited by spaces, tabs, line breaks and form feeds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    sums,
    to_binary,
)

WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE}]+"

# 2 ** 64 divided by the golden ratio: an odd multiplier that spreads small numbers widely.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the whitespace bytes in UTF-8 text."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenized text column, with words stored as byte ranges in a single buffer.

    In ``data``, each text is followed by a line feed. Text ``i`` starts at byte offset
    ``byte_bounds[i]`` and word offset ``bounds[i]``, and ends where the next text starts.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray | None = None) -> "Words":
        """Split on whitespace, or on bytes marked false in the ``word_bytes`` lookup table."""
        texts = texts.cast(pa.string()).fill_null("")
        data, byte_bounds = from_binary(pc.binary_join_element_wise(texts, "", "\n"))
        is_word_byte = ~is_whitespace(data) if word_bytes is None else word_bytes[data]
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading all its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        remaining_bytes = lengths[word_indices] - offsets
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_words] += sums(
            mix64(tail_blocks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
            sizes_to_offsets(tail_counts),
        )
        return hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER

    def stretches(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Extract the text span from each word in ``first`` through its counterpart in ``last``."""
        data = self.data.tobytes()
        spans = zip(self.starts[first], self.ends[last])
        return pa.array([data[start:end] for start, end in spans], pa.binary()).view(
            pa.string()
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary(self.data, offsets).view(pa.large_string())
        encoded = words_and_gaps.take(
            np.arange(0, len(offsets) - 1, 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
    ngram_hashes, current_size = hashes, 1
    while current_size < size:
        step = min(current_size, size - current_size)
        ngram_hashes = mix64(
            ngram_hashes[:-step] * _HASH_MULTIPLIER + ngram_hashes[step:]
        )
        current_size += step
    return ngram_hashes
