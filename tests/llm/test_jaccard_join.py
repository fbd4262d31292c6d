"""Test the Jaccard similarity join against a brute-force comparison of all document pairs."""

from itertools import combinations

import numpy as np
import pytest

from reeltally.llm import arrays, jaccard_join
from reeltally.llm.jaccard_join import count_intersections, cluster_similar_documents
from tests.llm.corpora import (
    index_by_id,
    make_corpus_df,
    apply_random_edits,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
    collect_by_doc_id,
)


def brute_force_clusters(documents, shingle_size, percent):
    shingles = {}
    for doc_id, text in documents.items():
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if right not in components[left]:
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    }


@pytest.mark.parametrize(("size", "percent", "block_rows"), [(5, 80, 512), (2, 60, 5)])
def test_shingle_counts_components_and_link_counts_match_brute_force(
    large, size, percent, block_rows
):
    texts = [
        apply_random_edits(generate_text(n % 3, 90), n, n % 11) for n in range(120)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [
        " ".join(chain_words[start : start + 100]).upper()
        for start in range(0, 300, 10)
    ]
    texts += [generate_text("edge", n_words) for n_words in (83, 84, 104)]
    texts += [generate_text(n, n % 9, vocabulary=2) for n in range(60)]
    texts += [apply_random_edits(generate_text("long", 170_000), 0, 100)]
    rows = [
        *((i * 37 % 1009, text) for i, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    clusters_df = cluster_similar_documents(
        make_corpus_df(large, rows), size, percent, block_rows
    )
    actual = collect_by_doc_id(clusters_df, "n_shingles", "component_id", "n_links")
    assert actual == brute_force_clusters(index_by_id(rows), size, percent)


def test_dense_overlapping_near_duplicate_clusters_match_brute_force(spark):
    words = generate_text("crowd", 220).split()
    originals = [" ".join(words[start : start + 200]) for start in (0, 14)]
    originals.append(f"{' '.join(words[:130])} {generate_text('other ending', 70)}")
    texts = [
        apply_random_edits(originals[n % 3], n, 1 + n % 11 // 3) for n in range(600)
    ]
    rows = [(i * 37 % 1009, text) for i, text in enumerate(texts + texts[:50])]
    clusters_df = cluster_similar_documents(make_corpus_df(spark, rows), block_rows=20)
    actual = collect_by_doc_id(clusters_df, "n_shingles", "component_id", "n_links")
    assert actual == brute_force_clusters(index_by_id(rows), 5, 80)


def test_near_duplicates_avoid_all_pairs_comparison(spark, monkeypatch):
    build_tiles = jaccard_join._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tiles_df = build_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    original = generate_text("template", 200)
    n_copies = 3000
    texts = [apply_random_edits(original, n, 1) for n in range(n_copies)] + [
        f"{original} {generate_text('tail', 30)}"
    ]
    clusters_df = cluster_similar_documents(
        make_corpus_df(spark, enumerate(texts)), block_rows=50
    )
    assert collect_by_doc_id(clusters_df, "component_id", "n_links") == dict.fromkeys(
        range(3001), (0, n_copies)
    )
    assert tile_row_counts[0] < 2 * n_copies


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = np.where(np.arange(3000) % 2, 0.01, 0.5)
    left, right = (rng.random((n_rows, 3000)) < density for n_rows in (70, 90))
    sparse = (
        (np.nonzero(matrix)[1], arrays.sizes_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    )
    assert (count_intersections(*sparse) == left.astype(int) @ right.T).all()


def test_empty_corpus_has_no_clusters(no_documents):
    assert cluster_similar_documents(no_documents).isEmpty()
