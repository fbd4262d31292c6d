"""Test the word and subword models against pure-Python reference implementations."""

import math
from collections import Counter

import pytest

from reeltally.llm.corpus import tokenizer_file
from reeltally.llm.queries import SCORING_VOCABULARY
from reeltally.llm.subword_model import (
    SubwordModel,
    adapt_model,
    load_vocabulary,
    score_documents,
)
from reeltally.llm.word_counts import count_words, compute_unigram_scores
from tests.llm.corpora import (
    index_by_id,
    make_corpus_df,
    tokenize_lowercase,
    make_edge_case_rows,
    generate_text,
    collect_by_doc_id,
)

MODEL = SubwordModel.of(
    {b" a": 9, b"ab": 7, b"a": 5, b"bab": 3, b" abab": 2, "é".encode(): 1}
)


def enumerate_segmentations(data, model):
    """Yield every segmentation of the bytes into subword pieces, with its probability."""
    if not data:
        yield (), 1.0
    for piece, weight in zip(model.pieces, model.weights):
        if data.startswith(piece):
            for rest, prob in enumerate_segmentations(data[len(piece) :], model):
                yield (piece, *rest), prob * math.exp(weight)


def to_normalized_bytes(text):
    return "".join(f" {word}" for word in tokenize_lowercase(text)).encode()


def test_score_sums_over_all_segmentations(spark):
    texts = [None, "", "a", "ABAB", "ababab\n\nbab é", "éÉ z", "a a a"]
    actual = collect_by_doc_id(
        score_documents(make_corpus_df(spark, enumerate(texts)), MODEL), "score"
    )
    for doc_id, text in enumerate(texts):
        total_prob = sum(
            prob
            for _, prob in enumerate_segmentations(to_normalized_bytes(text), MODEL)
        )
        assert actual[doc_id] == pytest.approx(
            (math.log10(total_prob * math.exp(MODEL.end_weight)),)
        )


def test_adaptation_step_weights_piece_counts_by_posterior(spark):
    texts = ["abab abab ba", "Aé", None]
    word_counts = count_words(make_corpus_df(spark, enumerate(texts)))
    adapted_model = adapt_model(MODEL, word_counts, steps=1, prior_pieces=1e-9)
    expected_counts = Counter(end=len(texts))
    for text in texts:
        segmentations = dict(enumerate_segmentations(to_normalized_bytes(text), MODEL))
        for pieces, prob in segmentations.items():
            for piece in pieces:
                expected_counts[piece] += prob / sum(segmentations.values())
    expected_probs = [
        expected_counts[piece] / expected_counts.total()
        for piece in [*MODEL.pieces, "end"]
    ]
    weights = [*adapted_model.weights, adapted_model.end_weight]
    assert list(map(math.exp, weights)) == pytest.approx(expected_probs, abs=1e-9)


def test_pretrained_vocabulary_gives_every_text_nonzero_probability(spark):
    model = load_vocabulary(tokenizer_file(SCORING_VOCABULARY))
    assert sum(map(math.exp, [*model.weights, model.end_weight])) == pytest.approx(1)
    rows = [
        (1, "the house is on the hill"),
        (2, "xqz jkvwp qz xj zqx vkjq"),
        *make_edge_case_rows(),
    ]
    actual = collect_by_doc_id(
        score_documents(make_corpus_df(spark, rows), model), "score", "perplexity"
    )
    assert actual.keys() == index_by_id(rows).keys()
    assert all(-math.inf < score < 0 for score, _ in actual.values())
    assert actual[1][1] < actual[2][1] / 5


@pytest.mark.parametrize("most_sent", [1, 300, 1 << 21])
def test_unigram_scores_match_reference_regardless_of_broadcast_limit(spark, most_sent):
    train_rows = [(n, generate_text(n, 50, vocabulary=400)) for n in range(20)] + [
        (20, None),
        (21, "one É"),
    ]
    rows = train_rows + make_edge_case_rows()
    expected_counts = Counter(
        token for _, text in train_rows for token in [*tokenize_lowercase(text), None]
    )
    denominator = expected_counts.total() + 0.1 * (len(expected_counts) + 1)
    word_counts = count_words(make_corpus_df(spark, train_rows))
    scores_df = compute_unigram_scores(
        make_corpus_df(spark, rows), word_counts, most_sent=most_sent
    )
    actual = collect_by_doc_id(scores_df, "n_tokens", "n_known", "base_score")
    assert (
        word_counts.tokens == expected_counts.total()
        and actual.keys() == index_by_id(rows).keys()
    )
    for doc_id, text in index_by_id(rows).items():
        token_counts = [
            expected_counts[token] for token in [*tokenize_lowercase(text), None]
        ]
        score = sum(math.log10((count + 0.1) / denominator) for count in token_counts)
        assert actual[doc_id] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score, rel=1e-10),
        )


def test_empty_corpus_leaves_model_unchanged_and_has_no_scores(spark, no_documents):
    word_counts = count_words(no_documents)
    assert adapt_model(MODEL, word_counts).weights == pytest.approx(MODEL.weights)
    scores_df = compute_unigram_scores(make_corpus_df(spark, [(1, "a b")]), word_counts)
    assert collect_by_doc_id(scores_df, "n_tokens", "n_known", "base_score") == {
        1: (3, 0, 0)
    }
    assert score_documents(no_documents, MODEL).isEmpty()
