"""Exact and near-duplicate line removal.

A line's tokens are its distinct words. A line is removed if any earlier line in the corpus, ordered
by ``doc_id`` and then position, has a Jaccard similarity of at least ``percent`` with it. The
earlier line may itself be removed. The search is an exact set-similarity join based on Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):

1. Sort tokens by ascending corpus frequency and deduplicate lines with identical token sets.
2. Index only each line's rarest tokens, since similar lines must share one (prefix filter).
3. Within each posting list, require similar sizes (length filter), enough remaining tokens
   (positional filter) and similar parity bitmaps. These filters have no false negatives.
4. Verify the remaining candidates against the actual words.

One match is enough to remove a line, which avoids enumerating all pairs in a cluster of similar
lines: each line's best candidate is verified first, and the others only if that one fails.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import (
    Columns,
    columns_to_numpy,
    materialize_and_clean_shuffle,
    settled,
)
from reeltally.llm.words import WORD_PATTERN, Words, split_words
from reeltally.operators.joins import lookup, lookup_skewed
from reeltally.operators.reuse import evaluate_once

# Tokens are counted in a fixed-size hash table. The result does not depend on token order, so
# slot collisions only affect performance.
_SLOT_BITS = 22
_HASH_BITS = np.uint64(56)

# A bitmap needs one 64-bit word per this many tokens to distinguish unrelated lines.
_TOKENS_PER_BITMAP_WORD = 80
_MAX_BITMAP_WORDS = 32

_POSTINGS_PER_BUCKET = 200_000

_LINE_KEYS = ["doc_id", "line_no"]
_MATCH_KEYS = ["match_doc_id", "match_line_no"]
# ``rest`` counts this token and those after it; ``previous`` is the preceding indexed token, or 0.
_POSTING_SCHEMA = "doc_id bigint, line_no int, size int, bitmap binary, token int, rest int, previous int"


def repeated_lines(
    documents: DataFrame, percent: int = 80, block_size: int = 1000
) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``match_doc_id`` and ``match_line_no`` per duplicate line.

    Lines are split on line feeds and numbered from 0. The match is one earlier line that meets the
    similarity threshold. Lines without words never match, so null and empty texts produce no rows.
    Null and duplicate IDs are handled as in :func:`corpus.deduplicate_by_id`, and other columns are
    ignored. Posting lists are split into blocks of about ``block_size`` lines, which only affects
    how the work is distributed.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    return _find_duplicate_lines(
        corpus.select_texts_by_id(documents), percent, block_size
    )


def remove_lines(
    documents: DataFrame, lines: DataFrame, keep_emptied: bool = True
) -> DataFrame:
    """Remove the given lines from each document's ``text``, preserving all other columns.

    Texts with no lines to remove, including nulls, are unchanged. A document that loses all its
    words is dropped unless ``keep_emptied`` is set.
    """
    deduplicated = corpus.deduplicate_by_id(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    removals = lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("cuts"))

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "cuts"
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: text_lines[line_no]), "\n"
        )

    original = F.col("document.text")
    is_unchanged = F.col("cuts").isNull()
    text = F.when(is_unchanged, original).otherwise(
        corpus.let(F.split(original, "\n"), join_remaining_lines)
    )
    cleaned = deduplicated.join(removals, "doc_id", "left").select(
        "*", evaluate_once(text).alias("text")
    )
    if not keep_emptied:
        cleaned = cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    updated_document = F.col("document").withField("text", F.col("text"))
    return cleaned.select(updated_document.alias("document")).select("document.*")


@settled
def _find_duplicate_lines(texts: DataFrame, percent: int, block_size: int) -> DataFrame:
    lines = _match_exact_duplicates(texts, percent)
    exact_matches = lines.filter("match_doc_id IS NOT NULL").select(
        *_LINE_KEYS, *_MATCH_KEYS
    )
    postings = _filter_postings(
        lines.filter("match_doc_id IS NULL"), percent, block_size
    )

    candidates_by_line = postings.filter("distance IS NOT NULL").groupBy(*_LINE_KEYS)
    best_candidates = candidates_by_line.agg(
        F.min(F.struct("distance", *_MATCH_KEYS)).alias("best")
    )
    near_matches = _verify_candidates(
        best_candidates.select(*_LINE_KEYS, "best.*"), texts, percent
    )

    probes = postings.filter("blocks > 1 OR distance IS NOT NULL")
    fallback_pairs = _find_all_candidates(
        lookup(probes, near_matches, _LINE_KEYS, "left_anti"), postings, percent
    )
    return exact_matches.unionByName(near_matches).unionByName(
        _verify_candidates(fallback_pairs, texts, percent)
    )


def _compute_signatures(texts: DataFrame, percent: int) -> DataFrame:
    """Compute the token-set fingerprint, token count, bitmap and prefix of each line with words.

    ``unique`` counts the prefix tokens that occur only once in the corpus. They sort first and are
    not indexed.
    """
    return materialize_and_clean_shuffle(
        corpus.map_chunks(
            texts,
            partial(
                _compute_chunk_signatures,
                rarity=_build_log_frequency_table(texts),
                percent=percent,
            ),
            "high bigint, low bigint, doc_id bigint, line_no int, size int, bitmap binary,"
            " unique int, prefix array<int>",
        )
    )


def _build_log_frequency_table(texts: DataFrame) -> np.ndarray:
    """Return each hash slot's log-scaled token count as a byte; a count of one maps to 0."""
    slot_counts = corpus.map_partitions(
        texts.select("text"), _count_tokens, "slot int, n float"
    )
    log_frequency = F.expr("smallint(least(ceil(6 * log2(sum(n))), 255)) AS level")
    table = np.zeros(1 << _SLOT_BITS, np.uint8)
    table.put(
        *columns_to_numpy(
            slot_counts.groupBy("slot").agg(log_frequency).toArrow(), "slot", "level"
        )
    )
    return table


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _count_tokens(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(1 << _SLOT_BITS, np.float32)
    for chunk in chunks:
        np.add.at(
            counts, _hash_to_slots(Words.of(chunk["text"]).hashes()), np.float32(1)
        )
    used_slots = np.flatnonzero(counts)
    yield {"slot": used_slots, "n": counts[used_slots]}


def _compute_chunk_signatures(
    chunk: pa.RecordBatch, rarity: np.ndarray, percent: int
) -> Columns:
    words = Words.of(chunk["text"])
    line_ends = np.flatnonzero(words.data == ord("\n"))
    doc_line_offsets = np.searchsorted(line_ends, words.byte_bounds)
    offsets = np.append(0, np.searchsorted(words.starts, line_ends))
    nonempty_lines = np.flatnonzero(np.diff(offsets))

    # Store the log frequency in the top byte so that each line's rarest tokens sort first.
    hashes = words.hashes()
    log_frequency = rarity[_hash_to_slots(hashes)].astype(np.uint64)
    tokens = log_frequency << _HASH_BITS | hashes & (
        (np.uint64(1) << _HASH_BITS) - np.uint64(1)
    )
    tokens, offsets = arrays.sort_unique_lists(
        tokens, np.append(offsets[nonempty_lines], offsets[-1])
    )
    sizes = np.diff(offsets)

    prefix_sizes = sizes - _ceil_div(sizes * percent, 100) + 1
    prefix = tokens[arrays.concat_ranges(offsets[:-1], prefix_sizes)]
    occurs_elsewhere = prefix >> _HASH_BITS > 0
    posting_offsets = arrays.sizes_to_offsets(occurs_elsewhere)[
        arrays.sizes_to_offsets(prefix_sizes)
    ]
    return {
        "high": arrays.sums(arrays.mix64(tokens), offsets).view(np.int64),
        "low": arrays.sums(tokens, offsets).view(np.int64),
        "doc_id": chunk["doc_id"].take(
            arrays.parent_indices(doc_line_offsets)[nonempty_lines]
        ),
        "line_no": arrays.concat_ranges(0, np.diff(doc_line_offsets))[nonempty_lines],
        "size": sizes,
        "bitmap": _build_bitmaps(tokens, sizes),
        "unique": prefix_sizes - np.diff(posting_offsets),
        "prefix": arrays.to_lists(
            prefix[occurs_elsewhere].astype(np.int32), posting_offsets
        ),
    }


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each line by flipping one bit per token.

    The Hamming distance between two bitmaps is a lower bound on the number of tokens in which their
    lines differ. See Sandes et al., "Bitmap Filter" (2017). Widths are powers of two so that a
    wider bitmap can be XOR-folded to the width of a narrower one.
    """
    min_widths = np.minimum(
        _ceil_div(sizes, _TOKENS_PER_BITMAP_WORD), _MAX_BITMAP_WORDS
    )
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = arrays.sizes_to_offsets(widths)
    bit_index = (tokens >> np.uint64(32)).view(np.int64)
    word_index = np.repeat(offsets[:-1], sizes) + (
        bit_index >> 6 & np.repeat(widths - 1, sizes)
    )
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, word_index, 1 << (bit_index & 63))
    return arrays.to_binary(bitmaps, offsets)


@settled
def _match_exact_duplicates(texts: DataFrame, percent: int) -> DataFrame:
    """Return each line's match if an earlier line has the same tokens, otherwise its signature."""
    lines = _compute_signatures(texts, percent)
    fingerprint = ["high", "low"]
    earliest = F.min(F.struct(*_LINE_KEYS, "size", "bitmap", "unique", "prefix")).alias(
        "earliest"
    )
    groups = lines.groupBy(*fingerprint).agg(
        earliest, F.expr("count(*) > 1 AS repeated")
    )
    distinct = materialize_and_clean_shuffle(
        groups.select(*fingerprint, "repeated", "earliest.*")
    )
    originals = distinct.filter("repeated").select(*fingerprint, *_LINE_KEYS)
    originals = originals.withColumnsRenamed(dict(zip(_LINE_KEYS, _MATCH_KEYS)))
    matches = lookup_skewed(
        lines.select(*fingerprint, *_LINE_KEYS), originals, fingerprint
    )
    duplicates = matches.filter("doc_id != match_doc_id OR line_no != match_line_no")
    return distinct.unionByName(duplicates, allowMissingColumns=True).drop(
        *fingerprint, "repeated"
    )


def _filter_postings(lines: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Return postings that could be part of a match, each with the best candidate in its block."""
    postings = lines.select(
        "*", F.posexplode("prefix").alias("place", "token")
    ).selectExpr(
        *_LINE_KEYS,
        "size",
        "bitmap",
        "token",
        "size - unique - place AS rest",
        "if(place = 0 OR prefix[place - 1] = token, 0, prefix[place - 1]) AS previous",
    )
    block_counts = postings.groupBy("token").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    hot_tokens = materialize_and_clean_shuffle(block_counts.filter("blocks > 1"))
    with_block_counts = lookup_skewed(postings, hot_tokens, "token", "left").fillna(
        1, "blocks"
    )
    num_postings = corpus.total(lines, F.size("prefix"))
    return materialize_and_clean_shuffle(
        corpus.map_groups(
            _assign_buckets(
                with_block_counts.withColumn("block", _line_block_id()), num_postings
            ),
            ["bucket"],
            partial(_filter_bucket, percent=percent),
            f"{_POSTING_SCHEMA}, blocks bigint, distance int, match_doc_id bigint, match_line_no int",
        )
    )


def _find_all_candidates(
    probes: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return all candidate pairs for the probes, searching every block of their posting lists."""
    probes = materialize_and_clean_shuffle(probes)
    indexed = postings.withColumns({"block": _line_block_id(), "probes": F.lit(False)})
    replicated_probes = probes.withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    combined = indexed.unionByName(
        replicated_probes.withColumn("probes", F.lit(True))
    ).drop(*_MATCH_KEYS)
    pairs = corpus.flat_map_groups(
        _assign_buckets(combined, postings.count() + corpus.total(probes, "blocks")),
        ["bucket"],
        partial(_probe_bucket, percent=percent),
        "doc_id bigint, line_no int, match_doc_id bigint, match_line_no int",
    )
    return pairs.distinct()


def _line_block_id() -> Column:
    return F.pmod(F.xxhash64(*_LINE_KEYS), "blocks")


def _assign_buckets(postings: DataFrame, num_postings: int) -> DataFrame:
    """Hash ``num_postings`` postings into buckets, keeping each block within one bucket."""
    num_buckets = corpus.bucket_count(
        postings.sparkSession, num_postings, _POSTINGS_PER_BUCKET
    )
    return postings.withColumn(
        "bucket", F.pmod(F.xxhash64("token", "block"), num_buckets)
    )


def _filter_bucket(postings: pa.RecordBatch, percent: int) -> Columns:
    doc_id, line_no, num_blocks = columns_to_numpy(postings, *_LINE_KEYS, "blocks")
    all_rows = np.ones(len(postings), bool)
    may_match = num_blocks > 1
    best, distances = np.full((2, len(postings)), -1)
    for probe, candidate, distance in _iter_candidates(
        postings, all_rows, all_rows, percent
    ):
        may_match[probe] = may_match[candidate] = True
        order = np.lexsort((line_no[candidate], doc_id[candidate], distance, probe))
        nearest = order[arrays.find_run_offsets(probe[order])[:-1]]
        best[probe[nearest]], distances[probe[nearest]] = (
            candidate[nearest],
            distance[nearest],
        )

    filtered = postings.filter(may_match)
    best = best[may_match]
    return {name: filtered[name] for name in filtered.column_names} | {
        "distance": pa.array(distances[may_match], mask=best < 0),
        "match_doc_id": doc_id[best],
        "match_line_no": line_no[best],
    }


def _probe_bucket(postings: pa.RecordBatch, percent: int) -> Iterator[Columns]:
    """Yield batches of pairs that pass the filters. One probe may pair with an entire block."""
    doc_id, line_no, is_probe = columns_to_numpy(postings, *_LINE_KEYS, "probes")
    for probe, candidate, _ in _iter_candidates(postings, is_probe, ~is_probe, percent):
        pair_columns = (
            doc_id[probe],
            line_no[probe],
            doc_id[candidate],
            line_no[candidate],
        )
        yield dict(zip(_LINE_KEYS + _MATCH_KEYS, pair_columns))


def _iter_candidates(
    postings: pa.RecordBatch, is_probe: np.ndarray, is_indexed: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, candidate indices, bitmap distances).

    A candidate is an indexed posting from an earlier line in the same block that passes all
    filters. All candidates for a given probe are yielded in the same batch.
    """
    doc_id, line_no, remaining, prev_token = columns_to_numpy(
        postings, *_LINE_KEYS, "rest", "previous"
    )
    token, block, size = (
        x.astype(np.int64) for x in columns_to_numpy(postings, "token", "block", "size")
    )
    bitmaps, bitmap_offsets = arrays.from_binary(postings["bitmap"], np.uint64)
    folded = arrays.reduce_lists(np.bitwise_xor, bitmaps, bitmap_offsets)

    # Sort by block and size so that the length and positional filters become a range lookup.
    block_key = np.unique(token << 32 | block, return_inverse=True)[1] << 40
    order = np.argsort(block_key + size)
    probe_rows = order[is_probe[order]]
    indexed_rows = order[is_indexed[order]]
    keys = (block_key + size)[indexed_rows]
    max_size = np.minimum(
        size * 100 // percent, remaining * np.int64(100 + percent) // percent - size
    )
    start = np.searchsorted(
        keys, (block_key + _ceil_div(size * percent, 100))[probe_rows]
    )
    end = np.searchsorted(keys, (block_key + max_size)[probe_rows], "right")

    for left, right in arrays.iter_pair_batches(start, np.maximum(end - start, 0)):
        probe, candidate = probe_rows[left], indexed_rows[right]
        total_size = size[probe] + size[candidate]
        min_overlap = _ceil_div(total_size * percent, 100 + percent)
        max_dist = total_size - 2 * min_overlap
        is_near = np.bitwise_count(folded[probe] ^ folded[candidate]) <= max_dist
        probe, candidate, max_dist = (
            x[is_near & (remaining[candidate] >= min_overlap)]
            for x in (probe, candidate, max_dist)
        )

        same_doc = doc_id[candidate] == doc_id[probe]
        is_earlier = np.where(
            same_doc,
            line_no[candidate] < line_no[probe],
            doc_id[candidate] < doc_id[probe],
        )
        # Skip pairs that also share the previous token; its posting list already covers them.
        is_redundant = (prev_token[probe] == prev_token[candidate]) & (
            prev_token[probe] != 0
        )
        probe, candidate, max_dist = (
            x[is_earlier & ~is_redundant] for x in (probe, candidate, max_dist)
        )

        distance = _bitmap_distances(bitmaps, bitmap_offsets, probe, candidate)
        yield tuple(x[distance <= max_dist] for x in (probe, candidate, distance))


def _bitmap_distances(
    bitmaps: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the wider bitmap to the narrower width."""
    widths = [offsets[side + 1] - offsets[side] for side in (left, right)]
    min_width = np.minimum(*widths)
    xor_offsets = arrays.sizes_to_offsets(min_width)
    xor_words = np.zeros(xor_offsets[-1], np.uint64)
    for side, width in zip((left, right), widths):
        word_index = arrays.concat_ranges(0, width)
        target_index = np.repeat(xor_offsets[:-1], width) + (
            word_index & np.repeat(min_width - 1, width)
        )
        np.bitwise_xor.at(
            xor_words,
            target_index,
            bitmaps[np.repeat(offsets[side], width) + word_index],
        )
    return arrays.sums(np.bitwise_count(xor_words).astype(np.int64), xor_offsets)


def _verify_candidates(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Return each line's earliest candidate that passes an exact Jaccard check, if any."""
    pairs = materialize_and_clean_shuffle(pairs.select(*_LINE_KEYS, *_MATCH_KEYS))
    if pairs.isEmpty():
        return pairs
    line_keys = pairs.select(*_LINE_KEYS).union(pairs.select(*_MATCH_KEYS))
    line_nos_by_doc = materialize_and_clean_shuffle(
        line_keys.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    )

    def extract_lines(text_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda n: F.struct(n.alias("line_no"), text_lines[n].alias("line")),
        )

    lines = F.inline(corpus.let(F.split("text", "\n"), extract_lines))
    lines = materialize_and_clean_shuffle(
        corpus.join_with_bitmap_filter(texts, line_nos_by_doc).select("doc_id", lines)
    )
    match_lines = lines.toDF(*_MATCH_KEYS, "match")
    pairs_with_text = lookup_skewed(
        lookup(pairs, lines, _LINE_KEYS), match_lines, _MATCH_KEYS, scatter_by="doc_id"
    )

    def is_similar(pair: Column) -> Column:
        intersection = F.array_intersect(pair[0], pair[1])
        union = F.array_union(pair[0], pair[1])
        return (
            F.size(intersection).cast("bigint") * 100
            >= F.size(union).cast("bigint") * percent
        )

    tokens = F.array(split_words(F.col("line")), split_words(F.col("match")))
    matches = pairs_with_text.filter(corpus.let(tokens, is_similar)).groupBy(
        *_LINE_KEYS
    )
    return materialize_and_clean_shuffle(
        matches.agg(F.min(F.struct(*_MATCH_KEYS)).alias("first")).select(
            *_LINE_KEYS, "first.*"
        )
    )


def _ceil_div(values: np.ndarray, divisor: int) -> np.ndarray:
    return (values + (divisor - 1)) // divisor
