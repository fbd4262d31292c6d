"""Test language identification on synthetic languages."""

from itertools import product

import numpy as np
import pytest

from reeltally.llm import arrays
from reeltally.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_by_doc_id,
)
from tests.support import create_dataframe, collect_row_counts

ALPHABETS = {"aa": "bdklmaeiu", "bb": "bdstraeoy", "cc": "бдклмаеиу"}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words).translate(
        str.maketrans(ALPHABETS["aa"], ALPHABETS[lang])
    )


def trained(spark, rows):
    return train_language_model(
        create_dataframe(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, n, 200))
        for lang in ALPHABETS
        for n in range(10)
    ]
    return trained(spark, [*rows, (None, "unlabelled"), ("aa", None), ("aa", "")])


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 0, 6, 1, 6, 0, 5, 2])
    scores = rng.normal(size=(sizes.sum(), 3))
    offsets = arrays.sizes_to_offsets(sizes)
    scores[::4, 1] = -np.inf
    decoded = arrays.to_lists(viterbi_decode(scores, offsets, 0.7), offsets).to_pylist()
    for doc_scores, labels in zip(np.split(scores, offsets[1:-1]), decoded):
        path_scores = {
            path: sum(row[label] for row, label in zip(doc_scores, path))
            - 0.7 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert tuple(labels) == max(path_scores, key=path_scores.get)


def test_foreign_sentences_and_scripts_become_spans_but_loanwords_do_not(spark, model):
    inserts = [
        generate_language_text("bb", "x", 12),
        generate_language_text("bb", "y", 1),
        generate_language_text("cc", "z", 1),
    ]
    texts = [
        f"{generate_language_text('aa', 'a', 20)} {insert} {generate_language_text('aa', 'b', 20)}"
        for insert in inserts
    ]
    actual = collect_by_doc_id(
        identify_languages(make_corpus_df(spark, enumerate(texts)), model),
        "score",
        "spans",
    )
    assert actual[0] == (
        pytest.approx(40 / 52),
        [("aa", 0, 20), ("bb", 20, 32), ("aa", 32, 52)],
    )
    assert actual[1] == (pytest.approx(1), [("aa", 0, 41)])
    assert actual[2][1] == [("aa", 0, 20), ("cc", 20, 21), ("aa", 21, 41)]


def test_predicts_known_language_for_every_row_with_a_letter(spark, model):
    rows = [(1, "12 + 3 = ½ ①"), (2, "漢字"), (3, "ª"), *make_edge_case_rows()]
    actual = identify_languages(make_corpus_df(spark, rows), model).collect()
    expected = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert sorted(
        ((row.doc_id, row.lang_pred in ALPHABETS) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert all(0 < row.score <= 1 or row[1:] == ("und", 0, []) for row in actual)


def test_handles_empty_training_set_and_empty_corpus(spark, model, no_documents):
    predictions_df = identify_languages(
        make_corpus_df(spark, [(1, "text")]), trained(spark, [])
    )
    assert collect_row_counts(predictions_df, "lang_pred", "score") == {("und", 0): 1}
    assert identify_languages(no_documents, model).isEmpty()


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            spark.range(300).selectExpr("id AS lang", "'text' AS text")
        )
