"""Test line deduplication against a brute-force comparison of all line pairs."""

import random

import pytest

from reeltally.llm.line_dedup import repeated_lines, remove_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    index_by_id,
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    collect_by_doc_id,
    words_in,
)
from tests.support import create_dataframe


def find_earlier_matches(documents, percent):
    lines = [
        ((doc_id, line_no), set(words_in(line)))
        for doc_id, text in documents.items()
        for line_no, line in enumerate((text or "").split("\n"))
        if words_in(line)
    ]
    matches = {}
    for i, (line_key, tokens) in enumerate(lines):
        for earlier_key, earlier_tokens in lines[:i]:
            overlap = len(tokens & earlier_tokens)
            if 100 * overlap >= percent * (len(tokens) + len(earlier_tokens) - overlap):
                matches.setdefault(line_key, set()).add(earlier_key)
    return matches


@pytest.mark.parametrize(("percent", "block_size"), [(80, 1000), (55, 4)])
def test_duplicate_lines_match_brute_force(large, percent, block_size):
    rng = random.Random(percent)
    sizes = [1, 4, 5, 10, 30, 79, 81, 165, 400, 3000]
    lines = [
        apply_random_edits(generate_text(size, size), n, n * size // 70)
        for size in sizes
        for n in range(25)
    ]
    lines += [generate_text(n, rng.randrange(14), vocabulary=12) for n in range(300)]
    rng.shuffle(lines)
    rows = [
        *((doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)),
        *make_edge_case_rows(),
    ]
    actual = repeated_lines(make_corpus_df(large, rows), percent, block_size).collect()

    expected = find_earlier_matches(index_by_id(rows), percent)
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert all(row[2:] in expected[row[:2]] for row in actual)


def test_remove_lines_preserves_other_lines_and_columns(spark):
    documents_df = make_corpus_df(
        spark, [(1, "a\r\n\nb\nc\n"), (2, "gone\n \n"), (3, None), (4, "")]
    )
    lines_df = create_dataframe(spark, [(1, 2), (2, 0)], "doc_id bigint, line_no int")
    expected = {1: ("a\r\n\nc\n",), 3: (None,), 4: ("",)}
    assert collect_by_doc_id(
        remove_lines(documents_df, lines_df), "text"
    ) == expected | {2: (" \n",)}
    cleaned_df = remove_lines(documents_df, lines_df, keep_emptied=False)
    assert collect_by_doc_id(cleaned_df, "text") == expected
    assert cleaned_df.columns == documents_df.columns and set(
        cleaned_df.select(*CONFLICTING_COLUMNS).first()
    ) == {"clash"}


def test_empty_corpus_has_no_duplicate_lines(no_documents):
    assert remove_lines(no_documents, repeated_lines(no_documents)).isEmpty()
