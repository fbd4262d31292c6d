"""Detects benchmark contamination in training documents, tolerating token substitutions.

Text is lowercased and tokenized on whitespace and ASCII punctuation. A document overlaps an item
if ``window`` consecutive tokens match with at most ``substitutions`` mismatches.

Overlaps are found with spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002): a mask hashes some
token positions and ignores the others. The masks are chosen so that at least one avoids any
placement of the substitutions, so there are no false negatives. Benchmark and training seeds are
joined, and each hit is verified against its surrounding tokens. Before the join, a size-capped
Bloom filter drops training seeds that are absent from the benchmark. A very large benchmark only
raises the filter's false positive rate.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import (
    Columns,
    columns_to_numpy,
    materialize_and_clean_shuffle,
)
from reeltally.llm.words import Words
from reeltally.operators.joins import lookup_skewed

_IS_TOKEN_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# The Bloom filter uses 256 bits per seed, capped at 32 MB. Three slices of a seed each set one bit.
_BITS_PER_SEED, _MOST_BITS = 256, 1 << 28
_PROBE_SHIFTS = (0, 18, 36)

_SEED_SCHEMA = "id bigint, seed bigint, position int, tokens int, context binary"


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks. In a mask, ``#`` is hashed and ``.`` is ignored."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######.#", "####.###", "##..#..####")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in placements):
                raise ValueError(f"the masks would miss substitutions at {replaced}")

    @property
    def reach(self) -> int:
        """Maximum number of tokens that can precede a seed hit within a window."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and token offsets ``start``, ``end`` and ``item_start``.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than the window must match exactly
    and in full. Items that are shorter than every mask, or have a null id, never match. The result
    has one row per document-item alignment, spanning its first to last match (``end`` exclusive).
    """
    return _find_overlaps(corpus.select_texts_by_id(documents), benchmark, seeds)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap a benchmark item.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``item_id`` and ``overlap_tokens`` for each
    document. The last two describe its longest overlap from :func:`find_benchmark_overlaps`, with
    ties broken by smallest item id. Null and empty texts are never flagged, and an empty benchmark
    flags nothing. Null and duplicate ids are handled as in :func:`corpus.deduplicate_by_id`, and
    other columns are ignored.
    """
    texts = corpus.select_texts_by_id(documents)
    overlaps = _find_overlaps(texts, benchmark, seeds).groupBy("doc_id")
    overlaps = overlaps.agg(
        F.count_distinct("item_id").alias("n_items"),
        F.expr("min(struct(start - end AS shortfall, item_id)) AS longest"),
    )
    return texts.join(
        materialize_and_clean_shuffle(overlaps), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "longest.item_id",
        "coalesce(-longest.shortfall, 0) AS overlap_tokens",
    )


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = corpus.select_id_and_text(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).dropna()
    items = corpus.replace_invalid_utf8(items)
    texts = corpus.replace_invalid_utf8(texts)
    item_seeds = materialize_and_clean_shuffle(
        corpus.map_chunks(
            items, partial(_extract_seeds, seeds=seeds, bloom=None), _SEED_SCHEMA
        )
    )
    extract_doc_seeds = partial(
        _extract_seeds, seeds=seeds, bloom=_build_bloom_filter(item_seeds)
    )
    doc_seeds = materialize_and_clean_shuffle(
        corpus.map_chunks(texts, extract_doc_seeds, _SEED_SCHEMA)
    )
    renames = {name: f"item_{name}" for name in item_seeds.columns if name != "seed"}
    verified = corpus.map_batches(
        lookup_skewed(doc_seeds, item_seeds.withColumnsRenamed(renames), "seed"),
        partial(_verify_hits, seeds=seeds),
        "doc_id bigint, item_id bigint, shift int, start int, end int",
    )
    merged = verified.groupBy("doc_id", "item_id", "shift")
    merged = merged.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.selectExpr(
        "doc_id", "item_id", "start", "end", "start - shift AS item_start"
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    bits = min(
        _MOST_BITS, 1 << (_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length()
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {bits - 1}" for shift in _PROBE_SHIFTS
    )
    set_bits = item_seeds.selectExpr(f"explode(array({probes})) AS bit")
    words = set_bits.groupBy(F.expr("bit DIV 64 AS word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")).toArrow()
    bloom = np.zeros(bits // 64, "<i8")
    bloom.put(*columns_to_numpy(words, "word", "bits"))
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    candidates = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit = (hashes >> np.uint64(shift)).view(np.int64) & (8 * len(bloom) - 1)
        present = np.flatnonzero(bloom[bit >> 3] >> (bit.astype(np.uint8) & 7) & 1)
        candidates = candidates[present]
        hashes = hashes[present]
    return candidates


def _extract_seeds(
    chunk: pa.RecordBatch, seeds: SpacedSeeds, bloom: np.ndarray | None
) -> Columns:
    """Return seeds that pass the filter, with context token hashes zero-padded outside the text."""
    words = Words.of(pc.utf8_lower(chunk["text"]), _IS_TOKEN_BYTE)
    tokens = words.hashes() | np.uint64(1)
    weights = arrays.mix64(
        np.arange(1, len(seeds.masks) * seeds.window + 1, dtype=np.uint64)
    )
    hits_by_mask = []
    for mask, mask_weights in zip(
        seeds.masks, weights.reshape(-1, seeds.window) | np.uint64(1)
    ):
        count = max(len(tokens) - len(mask) + 1, 0)
        hashes = arrays.mix64(
            sum(
                tokens[pos : pos + count] * mask_weights[pos]
                for pos in _hashed_offsets(mask)
            )
        )
        start = (
            np.arange(count) if bloom is None else _probe_bloom_filter(bloom, hashes)
        )
        doc_idx = np.searchsorted(words.bounds, start, "right") - 1
        hits = np.stack([hashes[start].view(np.int64), start, doc_idx])
        hits_by_mask.append(hits[:, start + len(mask) <= words.bounds[doc_idx + 1]])
    seed, start, doc_idx = np.hstack(hits_by_mask)

    doc_start = words.bounds[doc_idx]
    doc_end = words.bounds[doc_idx + 1]
    context = np.zeros((len(start), seeds.reach + seeds.window), np.uint64)
    for column in range(context.shape[1]):
        pos = start + (column - seeds.reach)
        context[:, column] = tokens.take(pos, mode="clip") * (
            (pos >= doc_start) & (pos < doc_end)
        )
    return {
        "id": chunk["doc_id"].take(doc_idx),
        "seed": seed,
        "position": start - doc_start,
        "tokens": doc_end - doc_start,
        "context": arrays.to_binary(
            context.ravel(), np.arange(len(start) + 1) * context.shape[1]
        ),
    }


def _verify_hits(hits: pa.RecordBatch, seeds: SpacedSeeds) -> Columns:
    """Keep the hits whose context contains a matching sliding window or the entire item."""
    width = seeds.reach + seeds.window
    doc_context, item_context = (
        arrays.from_binary(hits[name], np.uint64)[0].reshape(-1, width)
        for name in ("context", "item_context")
    )
    position, item_position, item_tokens = columns_to_numpy(
        hits, "position", "item_position", "item_tokens"
    )
    present = (doc_context != 0) & (item_context != 0)
    equal = present & (doc_context == item_context)

    matched = equal & (equal.sum(axis=1) == item_tokens)[:, None]
    for start in range(seeds.reach + 1):
        window = np.s_[:, start : start + seeds.window]
        meets_threshold = (
            equal[window].sum(axis=1) >= seeds.window - seeds.substitutions
        )
        matched[window] |= (
            equal[window] & (meets_threshold & present[window].all(axis=1))[:, None]
        )

    is_verified = matched.any(axis=1)
    context_start = position - seeds.reach
    return {
        "doc_id": hits["id"].filter(is_verified),
        "item_id": hits["item_id"].filter(is_verified),
        "shift": (position - item_position)[is_verified],
        "start": (context_start + matched.argmax(axis=1))[is_verified],
        "end": (context_start + width - matched[:, ::-1].argmax(axis=1))[is_verified],
    }
