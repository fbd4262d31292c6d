"""Test substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import arrays
from reeltally.llm.lempel_ziv import ReferenceBlock
from reeltally.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpora import (
    index_by_id,
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    collect_by_doc_id,
    words_in,
)

PASSAGES = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1)


def find_duplicate_positions(sequences, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    counts = Counter(
        ngram for words in sequences for _, ngram in enumerate_ngrams(words)
    )
    return [
        {
            start + i
            for start, ngram in enumerate_ngrams(words)
            if counts[ngram] > 1
            for i in range(window)
        }
        for words in sequences
    ]


def make_reference_block(passages):
    words = np.array([word for passage in passages for word in passage])
    return ReferenceBlock(
        words, arrays.sizes_to_offsets(np.array(list(map(len, passages))))
    )


@settings(deadline=None, database=None)
@given(PASSAGES, st.integers(2, 6))
def test_long_factors_and_boundary_checks_cover_exactly_the_duplicate_positions(
    passages, min_length
):
    actual = [set() for _ in passages]
    for passage_index, start, end in zip(
        *make_reference_block(passages).repeats(min_length)
    ):
        actual[passage_index] |= set(range(start, end))
    assert actual == find_duplicate_positions(passages, min_length)


def test_boundary_check_finds_duplicate_split_by_greedy_parse():
    block = make_reference_block([[1, 2, 3, 4, 5], [1, 2, 3], [2, 3, 4, 5]])
    assert sorted(zip(*block.parse())) == [(0, 0, 3), (0, 3, 5), (1, 0, 3), (2, 0, 4)]
    assert sorted(zip(*block.repeats(4))) == [(0, 1, 5), (2, 0, 4)]


@pytest.mark.parametrize(("window", "block_words"), [(35, 200_000), (6, 100)])
def test_removes_exactly_the_words_in_duplicate_windows(large, window, block_words):
    rng = random.Random(1)
    passage = generate_text("passage", 3 * window)
    texts = [
        f"{generate_text(n, n % 9)} {apply_random_edits(passage, n, n % 4)} {generate_text(-n, 20)}"
        for n in range(60)
    ]
    texts += [generate_text(n, rng.randrange(80), vocabulary=3) for n in range(20)]
    texts += [
        f"{generate_text('own', size)} between {generate_text('own', size)}"
        for size in (window - 1, window)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    cleaned_df = remove_duplicate_spans(
        make_corpus_df(large, rows), window, block_words
    )
    actual = collect_by_doc_id(cleaned_df, "n_words", "n_removed", "text")

    documents = index_by_id(rows)
    sequences = list(map(words_in, documents.values()))
    assert actual.keys() == documents.keys()
    for doc_id, words, duplicate_positions in zip(
        documents, sequences, find_duplicate_positions(sequences, window)
    ):
        n_words, n_removed, text = actual[doc_id]
        assert (n_words, n_removed) == (len(words), len(duplicate_positions))
        assert words_in(text) == [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        assert duplicate_positions or text == documents[doc_id]


def test_preserves_line_breaks_in_remaining_text(spark):
    documents_df = make_corpus_df(spark, [(1, "head\n\na b  c\ntail\n"), (2, "a\tb c")])
    assert collect_by_doc_id(remove_duplicate_spans(documents_df, 3), "text") == {
        1: ("head\n\ntail\n",),
        2: ("",),
    }


def test_empty_corpus_has_no_duplicate_spans(no_documents):
    assert find_duplicate_spans(no_documents).isEmpty()
