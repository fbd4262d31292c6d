"""Removes every sequence of ``window`` words that occurs more than once in the corpus.

The corpus serves as its own reference. It is partitioned into blocks that each fit in one task and
are indexed with a suffix array. Documents are greedily factorized against these blocks
(:mod:`lempel_ziv`), and the long factors, checked at their boundaries, are the duplicate spans.

Minimizers avoid sending each document to every block. The *anchor* of a window is its minimizer,
the smallest hash among its shorter word n-grams, and a *passage* is a run of windows with the same
anchor. Passages are partitioned by anchor, so a passage can only have a long factor in its own
block, and has none if its anchor is unique. Only passages with a repeated anchor are extracted,
after deduplication by anchor and 64-bit content hash.
"""

from functools import partial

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
    settled,
)
from reeltally.llm.lempel_ziv import ReferenceBlock
from reeltally.llm.words import Words, hash_ngrams
from reeltally.operators.joins import lookup_skewed

_PASSAGE_KEYS = ["anchor", "content"]


def find_duplicate_spans(
    documents: DataFrame, window: int = 35, block_words: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the spans that cover all duplicate windows.

    A window is a duplicate if its words also occur at another position, in any document. Every
    occurrence is reported, including the first. Spans use zero-based word offsets with an
    exclusive ``end``, and may overlap. ``block_words`` is the size of a reference block and only
    affects how the work is partitioned.
    """
    return _find_spans(corpus.select_texts_by_id(documents), window, block_words)


def remove_duplicate_spans(
    documents: DataFrame, window: int = 35, block_words: int = 200_000
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``.

    Words covered by :func:`find_duplicate_spans` are removed with their trailing whitespace; the
    rest is unchanged. A null text stays null and has no words, and a text shorter than the window
    is unchanged. Null and duplicate ids are handled by :func:`corpus.deduplicate_by_id`, and other
    columns are ignored.
    """
    texts = corpus.select_texts_by_id(documents)
    grouped_spans = _find_spans(texts, window, block_words).groupBy("doc_id")
    spans_by_doc = grouped_spans.agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    with_spans = texts.join(spans_by_doc, "doc_id", "left").select(
        "doc_id", "text", "spans.start", "spans.end"
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return corpus.map_chunks(with_spans, _remove_chunk_spans, schema)


@settled
def _find_spans(texts: DataFrame, window: int, block_words: int) -> DataFrame:
    if window < 2:
        raise ValueError("a window must have at least two words")
    candidates = _find_shared_passages(texts, window)
    excerpts = _extract_excerpts(texts, candidates, window, block_words)
    factors = _factorize_excerpts(excerpts, window, block_words)
    passage_spans = lookup_skewed(
        excerpts.drop("text"), factors, ["route", "spelling"]
    ).selectExpr(*_PASSAGE_KEYS, "shift + first AS first", "shift + last AS last")
    document_spans = lookup_skewed(candidates, passage_spans, _PASSAGE_KEYS)
    return document_spans.selectExpr(
        "doc_id", "start + first AS start", "start + last AS end"
    )


@settled
def _find_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the positions of passages whose anchor occurs more than once."""
    schema = "anchor bigint, content bigint, doc_id bigint, start int, windows int"
    passages = materialize_and_clean_shuffle(
        corpus.map_chunks(texts, partial(_find_passages, window=window), schema)
    )
    repeated_anchors = materialize_and_clean_shuffle(
        passages.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return lookup_skewed(passages, repeated_anchors, "anchor", "left_semi")


def _find_passages(chunk: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(chunk["text"])
    word_hashes = words.hashes()
    ngram_size = max(1, 2 * window // 5)
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    ngrams_per_window = window - ngram_size + 1
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)

    # Also start a new passage where the anchor recurs, so no passage contains a window twice.
    is_start = ngram_hashes[ngrams_per_window - 1 :] == anchors
    is_start[1:] |= anchors[1:] != anchors[:-1]
    is_start[words.bounds[:-1][words.counts >= window]] = True
    starts = np.flatnonzero(is_start)
    doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), words.bounds[doc_idx + 1] - window + 1
    )
    starts, doc_idx, ends = (x[starts < ends] for x in (starts, doc_idx, ends))

    # The first and last windows together cover all words of a passage.
    window_hashes = hash_ngrams(word_hashes, window)
    content_hashes = (
        arrays.mix64(window_hashes[starts] + (ends - starts).view(np.uint64))
        + window_hashes[ends - 1]
    )
    return {
        "anchor": anchors[starts].view(np.int64),
        "content": content_hashes.view(np.int64),
        "doc_id": chunk["doc_id"].take(doc_idx),
        "start": starts - words.bounds[doc_idx],
        "windows": ends - starts,
    }


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Extract the text of each distinct passage, with its partition key in ``route``.

    The key is the anchor, unless that anchor has enough distinct passages to skew a block. Those
    passages are split into single windows, each keyed by its own hash with its offset in ``shift``.
    """
    distinct_passages = candidates.groupBy(*_PASSAGE_KEYS).agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "start", "windows")).alias("at"),
    )
    distinct_passages = materialize_and_clean_shuffle(
        distinct_passages.select(*_PASSAGE_KEYS, "copies", "at.*")
    )
    skewed_anchors = (
        distinct_passages.groupBy("anchor")
        .count()
        .filter(F.col("count") * window > block_words // 4)
    )
    flagged = lookup_skewed(
        distinct_passages,
        materialize_and_clean_shuffle(skewed_anchors),
        "anchor",
        "left",
    )
    passage = F.struct(
        *_PASSAGE_KEYS,
        "copies",
        "start",
        "windows",
        F.isnotnull("count").alias("apart"),
    )
    passages_by_doc = materialize_and_clean_shuffle(
        flagged.groupBy("doc_id").agg(F.collect_list(passage).alias("passages"))
    )
    excerpts = corpus.map_chunks(
        corpus.join_with_bitmap_filter(texts, passages_by_doc),
        partial(_extract_chunk_excerpts, window=window),
        "anchor bigint, content bigint, copies bigint, shift int, route bigint, text string",
        corpus.CHUNK_BYTES // 8,
    )
    return materialize_and_clean_shuffle(
        excerpts.withColumn("spelling", F.xxhash64("text"))
    )


def _extract_chunk_excerpts(chunk: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(chunk["text"])
    passages = pa.RecordBatch.from_struct_array(chunk["passages"].flatten())
    doc_idx = chunk["passages"].value_parent_indices().to_numpy()
    anchors, starts, num_windows, is_skewed = columns_to_numpy(
        passages, "anchor", "start", "windows", "apart"
    )
    num_excerpts = np.where(is_skewed, num_windows, 1)
    passage_idx = arrays.parent_indices(arrays.sizes_to_offsets(num_excerpts))
    shift = arrays.concat_ranges(0, num_excerpts)
    first_word = (words.bounds[doc_idx] + starts)[passage_idx] + shift
    last_word = first_word + (num_windows - num_excerpts)[passage_idx] + window - 1
    window_hashes = (
        hash_ngrams(words.hashes(), window)[first_word].view(np.int64)
        if is_skewed.any()
        else 0
    )
    return {
        name: passages[name].take(passage_idx) for name in (*_PASSAGE_KEYS, "copies")
    } | {
        "shift": shift,
        "route": np.where(is_skewed[passage_idx], window_hashes, anchors[passage_idx]),
        "text": words.stretches(first_word, last_word),
    }


def _factorize_excerpts(
    excerpts: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return the long factors of each distinct excerpt as word ranges ``[first, last)``."""
    estimated_words = excerpts.count() * 3 * window // 2
    num_blocks = corpus.bucket_count(
        excerpts.sparkSession, estimated_words, block_words
    )
    distinct_excerpts = excerpts.groupBy("route", "spelling", "text").agg(
        F.sum("copies").alias("copies")
    )
    return materialize_and_clean_shuffle(
        corpus.map_groups(
            distinct_excerpts.withColumn("block", F.pmod("route", F.lit(num_blocks))),
            ["block"],
            partial(_factorize_block, window=window),
            "route bigint, spelling bigint, first int, last int",
        )
    )


def _factorize_block(block: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(block["text"])
    # Add excerpts with multiple occurrences to the reference twice, so they match themselves.
    reference_rows = np.append(
        np.arange(len(block)), np.flatnonzero(block["copies"].to_numpy() > 1)
    )
    sizes = words.counts[reference_rows]
    symbols = words.numbered()[0][
        arrays.concat_ranges(words.bounds[reference_rows], sizes)
    ]
    reference = ReferenceBlock(symbols, arrays.sizes_to_offsets(sizes))
    passage_idx, starts, ends = reference.repeats(window)

    base_offsets = reference.starts[reference_rows[passage_idx]]
    is_covered = _coverage_mask(
        base_offsets + starts, base_offsets + ends, len(reference.symbols)
    )
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    excerpt_idx = np.searchsorted(reference.starts, starts, "right") - 1
    return {
        "route": block["route"].take(excerpt_idx),
        "spelling": block["spelling"].take(excerpt_idx),
        "first": starts - reference.starts[excerpt_idx],
        "last": ends - reference.starts[excerpt_idx],
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_chunk_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    (starts, span_offsets), (ends, _) = arrays.from_lists(
        chunk["start"]
    ), arrays.from_lists(chunk["end"])
    base_offsets = words.bounds[arrays.parent_indices(span_offsets)]
    is_removed = _coverage_mask(
        base_offsets + starts, base_offsets + ends, len(words.starts)
    )

    removed_idx = np.flatnonzero(is_removed)
    text_ends = words.byte_bounds[np.searchsorted(words.bounds, removed_idx, "right")]
    removal_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1], text_ends
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        arrays.concat_ranges(
            words.starts[removed_idx], removal_ends - words.starts[removed_idx]
        )
    ] = False
    keep_mask[words.byte_bounds[1:] - 1] = False
    offsets = arrays.sizes_to_offsets(arrays.sums(keep_mask, words.byte_bounds))
    cleaned_text = arrays.to_binary(words.data[keep_mask], offsets).view(
        pa.large_string()
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": arrays.sums(is_removed, words.bounds),
        "text": pc.if_else(chunk["text"].is_valid(), cleaned_text, None),
    }
