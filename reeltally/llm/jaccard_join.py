"""Exact Jaccard similarity self-join over the word n-gram (shingle) sets of documents.

Let A be a binary matrix with documents as rows and shingles as columns. The product of A and its
transpose holds all intersection sizes. It is computed in tiles, and only for candidate pairs:

1. Documents with identical sets are deduplicated into one row.
2. A row of size n needs an overlap of ``percent`` of n. Singleton columns contribute to no overlap,
   so they are pruned, along with every row that then falls below this bound.
3. Where a lower bound proves that a large group of rows forms a clique (:mod:`near_copies`), its
   links are counted in bulk, and its rows are not multiplied with each other.
4. The rows are partitioned into blocks. Linked rows share one of their rarest columns, so a row is
   multiplied only with blocks that contain one of those (prefix filter) and have rows of a
   compatible size (length filter).
5. Each tile accumulates overlap counts, discards pairs below the threshold for their sizes, and
   emits link counts and a spanning forest rather than pairs.

Shingles are compared by 64-bit hashes. The cost is linear in the number of exact and lightly edited
duplicates. A near-duplicate that differs too much for step 3 is multiplied with its entire group.
"""

from collections.abc import Iterator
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
from reeltally.llm.near_copies import clique_links, with_cliques
from reeltally.llm.words import Words, hash_ngrams
from reeltally.operators.components import connected_components
from reeltally.operators.joins import lookup, lookup_skewed

_ENTRIES_PER_BUCKET = 1_000_000
_MAX_CACHED_COLUMNS = 200_000
# When sizing blocks, this many columns count as one additional row.
_COLUMNS_PER_ROW = 1000
# A column that contributes to more than this fraction of a tile is cheaper in a dense product.
_DENSITY_THRESHOLD = 1 / 256
_STRIP_COLUMNS = 1024

SparseRows = tuple[np.ndarray, np.ndarray]


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``percent``, after ASCII lowercasing. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` counts the linked documents, including exact duplicates.

    A text with fewer than ``shingle_words`` words is one shingle. A null or empty text has no
    shingles or links. Null and duplicate ids are handled as in :func:`corpus.deduplicate_by_id`,
    and other columns are ignored. ``block_rows`` only affects how the work is partitioned.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    return _jaccard_self_join(
        corpus.select_texts_by_id(documents), shingle_words, percent, block_rows
    )


@settled
def _jaccard_self_join(
    texts: DataFrame, shingle_words: int, percent: int, block_rows: int
) -> DataFrame:
    members = _group_identical_sets(texts, shingle_words)
    candidates = _prune_unmatchable_rows(texts, members, shingle_words, percent)
    rows = _with_minhash_buckets(
        _find_shared_columns(candidates, shingle_words, percent)
    )
    rows = with_cliques(rows, percent, crowd=block_rows)
    tile_links = corpus.map_groups(
        _tiles(_assign_blocks(rows, block_rows), percent),
        ["left", "right"],
        partial(_multiply_tile, percent=percent),
        "row_id bigint, root bigint, links bigint",
    )
    links = materialize_and_clean_shuffle(tile_links.unionByName(clique_links(rows)))
    components = connected_components(links.select("row_id", "root")).toDF(
        "row_id", "component"
    )
    degrees = links.groupBy("row_id").agg(F.sum("links").alias("links"))
    row_stats = materialize_and_clean_shuffle(
        degrees.join(components, "row_id", "left")
    )
    return lookup_skewed(members, row_stats, "row_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, row_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts
    # Pad short texts so that they produce exactly one shingle.
    padding = np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0)
    padded = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    sizes = np.maximum(counts + padding - shingle_words + 1, 0)
    starts = arrays.concat_ranges(arrays.sizes_to_offsets(counts + padding)[:-1], sizes)
    return arrays.sort_unique_lists(
        hash_ngrams(padded, shingle_words)[starts], arrays.sizes_to_offsets(sizes)
    )


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's set ``size``, representative ``row_id`` and number of ``copies``."""

    def compute_fingerprints(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = _shingle_sets(chunk["text"], shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "size": np.diff(offsets),
            "high": arrays.sums(arrays.mix64(shingles), offsets).view(np.int64),
            "low": arrays.sums(shingles, offsets).view(np.int64),
        }

    schema = "doc_id bigint, size bigint, high bigint, low bigint"
    fingerprints = materialize_and_clean_shuffle(
        corpus.map_chunks(texts, compute_fingerprints, schema)
    )
    groups = fingerprints.filter("size > 0").groupBy("high", "low")
    groups = groups.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    return materialize_and_clean_shuffle(
        lookup_skewed(
            fingerprints, groups.filter("copies > 1"), ["high", "low"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "coalesce(first, doc_id) AS row_id",
            "coalesce(copies, 1) AS copies",
        )
    )


def _prune_unmatchable_rows(
    texts: DataFrame, members: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the representative texts, dropping those with too many exclusive columns to match.

    This avoids the full transpose for most of the corpus. It samples half of the columns and uses
    truncated hashes, so it can only undercount a row's exclusive columns and never loses a link.
    """
    n_entries = corpus.total(members, "size") // 2
    buckets = corpus.bucket_count(texts.sparkSession, n_entries, _ENTRIES_PER_BUCKET)
    bucketed = corpus.map_partitions(
        texts,
        partial(_bucket_columns, shingle_words=shingle_words, buckets=buckets),
        "bucket bigint, columns binary, rows binary, alone binary",
        4 * corpus.CHUNK_BYTES,
    )
    exclusive_counts = corpus.map_groups(
        bucketed, ["bucket"], _count_exclusive_columns, "doc_id bigint, owned bigint"
    )
    exclusive_counts = exclusive_counts.groupBy("doc_id").agg(
        F.sum("owned").alias("owned")
    )
    rows = members.filter("doc_id = row_id AND size > 0").join(
        exclusive_counts, "doc_id", "left"
    )
    rows = rows.filter(f"100 * (size - coalesce(owned, 0)) >= {percent} * size")
    return corpus.join_with_bitmap_filter(
        texts, materialize_and_clean_shuffle(rows.select("doc_id", "copies"))
    )


def _bucket_columns(
    chunks: Iterator[pa.RecordBatch], shingle_words: int, buckets: int
) -> Iterator[Columns]:
    """Yield each chunk's distinct sampled columns by bucket, skipping cached duplicates."""
    duplicates = np.zeros(0, np.int64)
    for chunk in chunks:
        shingles, offsets = _shingle_sets(chunk["text"], shingle_words)
        shingles = shingles.view(np.int64)
        sampled = np.flatnonzero(shingles >= 0)
        sampled = sampled[
            ~pc.is_in(shingles[sampled], pa.array(duplicates)).to_numpy(
                zero_copy_only=False
            )
        ]
        order = sampled[np.argsort(shingles[sampled])]
        runs = arrays.find_run_offsets(shingles[order])
        first = order[runs[:-1]]
        is_singleton = np.diff(runs) == 1
        duplicates = np.append(duplicates, shingles[first[~is_singleton]])[
            -_MAX_CACHED_COLUMNS:
        ]

        rows = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
        bucket = (shingles[first] >> 32) * buckets >> 31
        bucket_offsets = arrays.find_run_offsets(bucket)
        yield {
            "bucket": bucket[bucket_offsets[:-1]],
            "columns": arrays.to_binary(
                shingles[first].astype(np.uint32), bucket_offsets
            ),
            "rows": arrays.to_binary(rows[first], bucket_offsets),
            "alone": arrays.to_binary(is_singleton, bucket_offsets),
        }


def _count_exclusive_columns(bucket: pa.RecordBatch) -> Columns:
    columns = arrays.from_binary(bucket["columns"], np.uint32)[0].astype(np.int64)
    packed = np.sort(columns << 32 | np.arange(len(columns)))
    runs = arrays.find_run_offsets(packed >> 32)
    is_exclusive = np.zeros(len(columns), bool)
    is_exclusive[packed[runs[:-1][np.diff(runs) == 1]] & 0xFFFFFFFF] = True
    is_exclusive &= arrays.from_binary(bucket["alone"], bool)[0]
    rows = arrays.from_binary(bucket["rows"], np.int64)[0]
    return dict(
        zip(("doc_id", "owned"), np.unique(rows[is_exclusive], return_counts=True))
    )


def _find_shared_columns(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return shared columns (rarest first) and ``prefix`` length for rows that can still match."""

    def build_incidence_rows(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = _shingle_sets(chunk["text"], shingle_words)
        columns = arrays.to_lists(shingles.view(np.int64), offsets)
        ids = {"row_id": chunk["doc_id"], "copies": chunk["copies"]}
        return ids | {"size": np.diff(offsets), "columns": columns}

    schema = "row_id bigint, copies bigint, size bigint, columns array<bigint>"
    matrix = materialize_and_clean_shuffle(
        corpus.map_chunks(texts, build_incidence_rows, schema)
    )
    entries = matrix.select("row_id", F.explode("columns").alias("shingle"))
    doc_freqs = materialize_and_clean_shuffle(
        entries.groupBy("shingle").count().filter("count > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    shared = lookup_skewed(entries, doc_freqs, "shingle")
    shared = shared.groupBy("row_id").agg(sorted_shingles.alias("columns"))
    prefix = F.expr(f"int(size(columns) - (size * {percent} + 99) DIV 100 + 1)")
    rows = matrix.drop("columns").join(shared, "row_id").withColumn("prefix", prefix)
    return rows.filter("prefix > 0")


def _with_minhash_buckets(rows: DataFrame) -> DataFrame:
    """Materialize the rows with a MinHash bucket, ``home``, that similar rows tend to share."""
    frequent_half = "slice(columns, int(size(columns) DIV 2) + 1, size(columns))"
    return materialize_and_clean_shuffle(
        rows.withColumn("home", F.array_min(F.expr(frequent_half)))
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row a size-bounded ``block`` within its clique, or else its MinHash bucket."""
    rows = rows.withColumn(
        "home", F.xxhash64(F.coalesce("clique", "home"), F.isnull("clique"))
    )
    weight = F.expr(f"1 + size(columns) DIV {_COLUMNS_PER_ROW}")
    block_counts = rows.groupBy("home").agg(
        F.ceil(F.sum(weight) / block_rows).alias("parts")
    )
    salt = F.pmod(F.xxhash64("row_id"), F.coalesce("parts", F.lit(1)))
    joined = lookup_skewed(
        rows,
        materialize_and_clean_shuffle(block_counts.filter("parts > 1")),
        "home",
        "left",
    )
    return joined.withColumn("block", F.xxhash64("home", salt))


def _tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Replicate each row to every tile (``left`` and ``right`` block pair) where it may match."""
    prefix_shingles = F.expr("explode(slice(columns, 1, prefix)) AS shingle")
    postings = materialize_and_clean_shuffle(
        rows.select("row_id", "clique", "block", "size", prefix_shingles)
        .groupBy("shingle", "clique", "block")
        .agg(
            F.collect_list("row_id").alias("row_ids"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
    )
    # Join to cliques before expanding to blocks, so intra-clique block pairs are never generated.
    clique_key = "struct(shingle, clique) AS party"
    probes = lookup_skewed(
        postings, postings.selectExpr("shingle", clique_key).distinct(), "shingle"
    )
    probes = probes.filter("clique IS NULL OR clique IS DISTINCT FROM party.clique")
    other_blocks = postings.selectExpr(
        clique_key, "block AS other", "least AS low", "most AS high"
    )
    length_filter = f"100 * most >= {percent} * low AND 100 * high >= {percent} * least"
    pairs = lookup_skewed(probes, other_blocks, "party", scatter_by="block").filter(
        length_filter
    )
    pairs = pairs.filter("block != other OR size(row_ids) > 1").groupBy(
        "block", "other"
    )
    tile_rows = pairs.agg(
        F.array_distinct(F.flatten(F.collect_list("row_ids"))).alias("row_ids")
    )
    return lookup(
        tile_rows.selectExpr("other", "explode(row_ids) AS row_id"), rows, "row_id"
    ).select(
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
        *("block", "row_id", "size", "copies", "columns"),
    )


def _multiply_tile(tile: pa.RecordBatch, percent: int) -> Columns:
    """Return each linked row's link count and component root (smallest row id) within this tile."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    )
    left_id, left_size, left_copies = columns_to_numpy(left, "row_id", "size", "copies")
    right_id, right_size, right_copies = columns_to_numpy(
        right, "row_id", "size", "copies"
    )
    overlap = count_intersections(
        arrays.from_lists(left["columns"]), arrays.from_lists(right["columns"])
    )
    linked = (100 + percent) * overlap >= percent * (left_size[:, None] + right_size)
    if tile["left"][0] == tile["right"][0]:
        linked = np.triu(linked, 1)

    ids, node_idx = np.unique(np.concatenate([left_id, right_id]), return_inverse=True)
    links = np.zeros(len(ids), np.int64)
    np.add.at(
        links, node_idx, np.concatenate([linked @ right_copies, left_copies @ linked])
    )
    left_idx, right_idx = np.nonzero(linked)
    roots = _label_components(
        len(ids), node_idx[left_idx], node_idx[len(left_id) + right_idx]
    )
    return {
        "row_id": ids[links > 0],
        "root": ids[roots][links > 0],
        "links": links[links > 0],
    }


def count_intersections(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse binary matrices, as a dense array.

    Each input is in CSR form: column indices and row offsets. Sparse columns add their outer
    products entry by entry, while frequent columns are multiplied in dense strips.
    """
    shape = len(left[1]) - 1, len(right[1]) - 1
    column_ids, column = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_column, right_column = np.split(column, [len(left[0])])
    left_row = arrays.parent_indices(left[1])
    right_row = arrays.parent_indices(right[1])
    left_nnz = np.bincount(left_column, minlength=len(column_ids))
    right_nnz = np.bincount(right_column, minlength=len(column_ids))
    is_dense = left_nnz * right_nnz > _DENSITY_THRESHOLD * shape[0] * shape[1]

    product = np.zeros(shape, np.int64)
    right_by_column = right_row[np.argsort(right_column)]
    starts = arrays.sizes_to_offsets(right_nnz)
    sizes = np.where(is_dense, 0, right_nnz)
    for left_idx, right_idx in arrays.iter_pair_batches(
        starts[left_column], sizes[left_column]
    ):
        np.add.at(
            product.ravel(),
            left_row[left_idx] * shape[1] + right_by_column[right_idx],
            1,
        )

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    sides = (left_row, dense_idx[left_column], shape[0]), (
        right_row,
        dense_idx[right_column],
        shape[1],
    )
    for start in range(0, is_dense.sum(), _STRIP_COLUMNS):
        left_strip, right_strip = (_build_dense_strip(*side, start) for side in sides)
        product += (left_strip @ right_strip.T).astype(np.int64)
    return product


def _build_dense_strip(
    row: np.ndarray, column: np.ndarray, n_rows: int, start: int
) -> np.ndarray:
    in_strip = (column >= start) & (column < start + _STRIP_COLUMNS)
    strip = np.zeros((n_rows, _STRIP_COLUMNS), np.float32)
    strip[row[in_strip], column[in_strip] - start] = 1
    return strip


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label connected components by min-label hooking and path compression until convergence."""
    label = np.arange(n_nodes)
    while (unmerged := label[src] != label[dst]).any():
        endpoint_labels = label[src[unmerged]], label[dst[unmerged]]
        np.minimum.at(label, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels))
        while (label != label[label]).any():
            label = label[label]
    return label
