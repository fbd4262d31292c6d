"""Tests for tokenization, word hashing and deduplication by document ID."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import arrays, corpus
from reeltally.llm.words import Words, hash_ngrams
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    index_by_id,
    make_corpus_df,
    make_edge_case_rows,
    collect_by_doc_id,
    words_in,
)

TEXTS = st.lists(
    st.none() | st.text("ab\x00é\xa0\U0001f600 \t\n\x0b\r", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_in(text)]
    word_ids, vocabulary = words.numbered()
    assert vocabulary.take(word_ids).to_pylist() == expected
    assert words.counts.tolist() == [len(words_in(text)) for text in texts]
    for n in (1, 2, 5):
        ngrams = [tuple(expected[i : i + n]) for i in range(len(expected) - n + 1)]
        hashes = hash_ngrams(words.hashes(), n).tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=6))
def test_ragged_lists_are_summed_and_deduplicated(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = arrays.sizes_to_offsets(
        np.array([len(sublist) for sublist in lists], np.int64)
    )
    assert arrays.sums(values, offsets).tolist() == [sum(sublist) for sublist in lists]
    deduplicated = arrays.to_lists(*arrays.sort_unique_lists(values, offsets))
    assert deduplicated.to_pylist() == [sorted(set(sublist)) for sublist in lists]


def test_deduplicate_by_id_keeps_max_text_and_drops_null_ids(spark):
    documents_df = corpus.deduplicate_by_id(
        make_corpus_df(spark, make_edge_case_rows())
    )
    assert documents_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_by_doc_id(documents_df, "text") == {
        doc_id: (text,) for doc_id, text in index_by_id(make_edge_case_rows()).items()
    }


def test_map_chunks_limits_chunk_size_without_splitting_texts(spark):
    df = spark.range(0, 9, 1, 1).selectExpr("repeat('x', if(id = 4, 100, 4)) AS text")
    sizes_df = corpus.map_chunks(
        df, lambda chunk: {"rows": [len(chunk)]}, "rows int", 10
    )
    assert [row.rows for row in sizes_df.collect()] == [2, 2, 1, 2, 2]
