"""Test benchmark overlap detection against a brute-force comparison of all alignments."""

from itertools import combinations

import numpy as np
import pytest

from reeltally.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    index_by_id,
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    collect_by_doc_id,
)
from tests.support import create_dataframe, collect_row_counts

UNCONTAMINATED = (False, 0, None, 0)


def make_benchmark_df(spark, items):
    return create_dataframe(spark, list(items), "item_id bigint, text string")


def collect_contamination_flags(documents_df, benchmark_df):
    columns = "contaminated", "n_items", "item_id", "overlap_tokens"
    return collect_by_doc_id(flag_contaminated(documents_df, benchmark_df), *columns)


def find_aligned_overlaps(text, item):
    match_matrix = np.equal.outer(text.split(), item.split())
    for shift in range(-match_matrix.shape[1], match_matrix.shape[0]):
        diagonal = match_matrix.diagonal(-shift)
        starts = [
            i for i in range(len(diagonal) - 12) if diagonal[i : i + 13].sum() >= 11
        ]
        matched = [
            max(shift, 0) + i for s in starts for i in range(s, s + 13) if diagonal[i]
        ]
        if matched:
            yield min(matched), max(matched) + 1, min(matched) - shift


def test_finds_exactly_the_overlaps_with_at_most_two_substitutions(any_size):
    items = [
        generate_text("exact", 13),
        generate_text("longer", 50),
        generate_text("dull", 40, vocabulary=2),
    ]
    quotes = (apply_random_edits(items[n % 3], n, n % 7) for n in range(60))
    texts = [
        f"{generate_text(n, n % 4)} {quote} {generate_text(-n, 3)}"
        for n, quote in enumerate(quotes)
    ]
    for replaced in [*combinations(range(13), 2), *combinations(range(13), 3)]:
        words = (
            "other" if i in replaced else word
            for i, word in enumerate(items[0].split())
        )
        texts.append(" ".join(words))
    overlaps_df = find_benchmark_overlaps(
        make_corpus_df(any_size, enumerate(texts)),
        make_benchmark_df(any_size, enumerate(items)),
    )
    assert sorted(collect_row_counts(overlaps_df).elements()) == sorted(
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in find_aligned_overlaps(text, item)
    )


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    long = generate_text("long item", 20) + " été"
    short = generate_text("short", 9)
    tiny = generate_text("tiny", 7)
    items = [
        (7, long),
        (7, long),
        (3, long),
        (4, short),
        (5, tiny),
        (6, None),
        (None, tiny * 9),
    ]
    halves = long[: len(long) // 2], long[len(long) // 2 :]
    texts = [
        long.upper().replace(" ", ",\n"),
        f"({short})",
        short[:-1],
        tiny * 9,
        *halves,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_contamination_flags(
        make_corpus_df(spark, rows).coalesce(1).sort("doc_id"),
        make_benchmark_df(spark, items),
    )
    assert actual == dict.fromkeys(index_by_id(rows), UNCONTAMINATED) | {
        0: (True, 2, 3, 21),
        1: (True, 1, 4, 9),
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("######.#",))


def test_empty_tables_have_no_overlaps(spark, no_documents):
    text = generate_text("any", 20)
    assert collect_contamination_flags(
        make_corpus_df(spark, [(1, text)]), make_benchmark_df(spark, [])
    ) == {1: UNCONTAMINATED}
    assert (
        collect_contamination_flags(no_documents, make_benchmark_df(spark, [(1, text)]))
        == {}
    )
