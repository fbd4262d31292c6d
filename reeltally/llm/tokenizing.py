"""Tokenizes documents and splits the token ids into pieces that each fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import Columns
from reeltally.llm.memory import release_memory
from reeltally.llm.words import is_whitespace

# Once a task's fragment cache exceeds this many tokens, rarely used entries are evicted.
_REMEMBERED_TOKENS = 2_000_000
_FRAGMENTS_PER_CALL = 500


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. ``end_id`` is appended to every document, so a null
    or empty text yields only that id. A document with more than ``capacity`` ids is split into
    full pieces, with any remainder in the first piece; ``start`` is the piece's token offset.

    The file must define a byte-level tokenizer. Special tokens that appear in a text are encoded
    as plain text. Null and duplicate ids are handled by :func:`corpus.deduplicate_by_id`, and
    other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return corpus.map_partitions(
        corpus.replace_invalid_utf8(corpus.select_texts_by_id(documents)),
        partial(
            _tokenize_partition, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Wraps a byte-level tokenizer with a cache to avoid re-encoding repeated words.

    Such a tokenizer never merges across the end of a word, so a text's ids are the concatenated
    ids of its *fragments*: each word with its leading whitespace.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        splits_by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not splits_by_word
            or pre_tokenizer.add_prefix_space
            or self.tokenizer.normalizer
        ):
            raise ValueError(
                "the tokenizer must be byte-level, and leave the text as it is"
            )

        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        # Lookup table that detects trailing Unicode whitespace from the last two bytes.
        self.ends_blank = np.zeros((256, 256), bool)
        for whitespace_char in filter(str.isspace, map(chr, range(0x3001))):
            *prefix_bytes, last_byte = whitespace_char.encode()
            self.ends_blank[
                prefix_bytes[-1] if prefix_bytes else slice(None), last_byte
            ] = True

        self.known = pa.array([], pa.large_binary())
        self.reused = np.zeros(0, bool)
        self.ids = np.zeros(0, "<u4")
        self.bounds = np.zeros(1, np.int64)
        # Parsing a definition uses several times as much memory as the loaded tokenizer.
        del vocabulary
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if len(self.ids) > _REMEMBERED_TOKENS:
            self._forget_rare()
        data, byte_offsets = arrays.from_binary(texts.fill_null(""))
        whitespace_idx = np.flatnonzero(is_whitespace(data))
        preceding_bytes = [
            data.take(whitespace_idx - lag, mode="clip") for lag in (2, 1)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[whitespace_idx[~self.ends_blank[*preceding_bytes]]] = is_boundary[
            byte_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = arrays.to_binary(data, boundaries).dictionary_encode()
        cache_idx = self._entries(fragments.dictionary)[fragments.indices.to_numpy()]
        ids, offsets = self._ids_of(cache_idx)
        return ids, offsets[np.searchsorted(boundaries, byte_offsets)]

    def _ids_of(self, cache_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.bounds[cache_idx + 1] - self.bounds[cache_idx]
        return self.ids[
            arrays.concat_ranges(self.bounds[cache_idx], sizes)
        ], arrays.sizes_to_offsets(sizes)

    def _forget_rare(self) -> None:
        """Evict fragments that have had no cache hits since the last eviction."""
        retained_idx = np.flatnonzero(self.reused)
        self.known, self.reused = self.known.take(retained_idx), np.zeros(
            len(retained_idx), bool
        )
        self.ids, self.bounds = self._ids_of(retained_idx)

    def _entries(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache indices of these distinct fragments, encoding any cache misses."""
        # Build the hash table on the input fragments, which are far fewer than the cached ones.
        input_idx = pc.index_in(self.known, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        self.reused[hits] = True
        cache_idx = np.full(len(fragments), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.known) + np.arange(len(misses))
        self._remember(fragments.take(misses))
        return cache_idx

    def _remember(self, fragments: pa.Array) -> None:
        words = (
            fragments.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        id_batches = (
            self.tokenizer.encode_batch_fast(
                [words[start : start + _FRAGMENTS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for start in range(0, len(words), _FRAGMENTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), "<u4")
        offsets = np.searchsorted(
            arrays.sizes_to_offsets(self.token_bytes[ids]),
            arrays.from_binary(fragments)[1],
        )
        self.bounds = np.append(self.bounds, len(self.ids) + offsets[1:])
        self.ids = np.append(self.ids, ids)
        self.known = pa.concat_arrays([self.known, fragments])
        self.reused = np.append(self.reused, np.zeros(len(fragments), bool))


def _tokenize_partition(
    chunks: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[Columns]:
    encoder = None
    for chunk in chunks:
        encoder = encoder or Encoder(definition)
        ids, offsets = encoder.encode(chunk["text"])
        # Arrow would otherwise retain the memory of every stale copy of the fragment cache.
        release_memory()
        doc_lengths = np.diff(offsets) + 1
        num_pieces = -(-doc_lengths // capacity)
        piece_idx = arrays.concat_ranges(0, num_pieces)
        piece_ends = (
            np.repeat(doc_lengths - (num_pieces - 1) * capacity, num_pieces)
            + piece_idx * capacity
        )
        piece_lengths = np.minimum(piece_ends, capacity)
        yield {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), num_pieces),
            "piece": piece_idx,
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids": arrays.to_binary(
                np.insert(ids, offsets[1:], end_id),
                arrays.sizes_to_offsets(piece_lengths),
            ),
        }
