"""Test quality metrics, rules and rule ordering. Low-quality and abusive texts are synthetic."""

import re
from collections import Counter

from pyspark.sql import functions as F

from reeltally.llm.quality_rules import (
    STANDARD_RULES,
    Rule,
    apply_rules,
    filter_passing_documents,
    plan_cascade,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    words_in,
)
from tests.support import get_executed_plan, collect_row_counts

GOOD_TEXT = generate_text("good", 60)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 19),
    "repetitive": f"{GOOD_TEXT} {GOOD_TEXT}",
    "word_length": GOOD_TEXT.replace(" ", "abcdefghijklm "),
    "many_symbols": GOOD_TEXT.replace(" ", "## "),
    "repeated_lines": GOOD_TEXT + "\nmenu" * 5,
    "repeated_words": " ".join(f"{word} {word}" for word in GOOD_TEXT.split()),
    "shouting": GOOD_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "placeholder": f"Lorem ipsum {GOOD_TEXT}",
    "abusive": f"{GOOD_TEXT} Stupid idiot!",
}


def compute_reference_metrics(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    duplicate_positions = {start + i for start in starts for i in range(8)}
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def test_metrics_match_reference_for_every_row(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a " * 8,
        "a " * 9,
        "a\n\n\na\n \n \na\r\na",
        "#*$%&|<> \U0001f600",
    ]
    texts += [generate_text(n, n, vocabulary=2) for n in range(60)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics_df = apply_rules(make_corpus_df(spark, rows), rules=[], report=metric_names)
    expected = Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )
    assert collect_row_counts(metrics_df, "document.doc_id", *metric_names) == expected


def test_each_rule_rejects_matching_text_without_python_udfs(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in STANDARD_RULES]
    cases = [
        *LOW_QUALITY_TEXTS.items(),
        ("too_short", None),
        ("too_short", ""),
        (None, f"{GOOD_TEXT} trash"),
    ]
    result_df = apply_rules(make_corpus_df(spark, ((None, text) for _, text in cases)))
    assert collect_row_counts(result_df, "rejected_by", "document.text") == Counter(
        cases
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_filter_preserves_columns_and_duplicate_rows(spark):
    documents_df = make_corpus_df(
        spark, [(1, GOOD_TEXT), (1, GOOD_TEXT), (None, GOOD_TEXT), (2, None)]
    )
    assert collect_row_counts(
        filter_passing_documents(documents_df)
    ) == collect_row_counts(documents_df.where("text IS NOT NULL"))


def test_orders_rules_by_rejections_per_cost_on_remaining_rows(spark):
    def slow_predicate(m):
        return F.sha2(F.repeat(m["text"], 100_000), 512) != ""

    rules = [
        Rule("slow", lambda m: slow_predicate(m) & (m["n_words"] < 9)),
        Rule("slow and redundant", lambda m: slow_predicate(m) & (m["n_words"] < 4)),
        Rule("slow and rare", lambda m: slow_predicate(m) & (m["n_words"] == 10)),
        Rule("quick", lambda m: m["n_words"] < 4),
    ]
    documents_df = make_corpus_df(spark, ((n, "a " * (1 + n % 10)) for n in range(100)))
    steps = plan_cascade(documents_df, rules)
    assert [step.rule.name for step in steps] == [
        "quick",
        "slow",
        "slow and rare",
        rules[1].name,
    ]
    assert round(steps[0].selectivity, 1) == 0.3


def test_rules_short_circuit_after_first_rejection(spark):
    error_expr = F.raise_error("asked needlessly").cast("boolean")
    rules = [
        Rule("all", lambda m: m["n_words"] > 0),
        Rule("never", lambda m: error_expr),
    ]
    result_df = apply_rules(
        make_corpus_df(spark, [(1, GOOD_TEXT)]), rules, sample_rows=0
    )
    assert collect_row_counts(result_df, "rejected_by") == {("all",): 1}


def test_empty_corpus_has_no_passing_documents(no_documents):
    assert filter_passing_documents(no_documents).isEmpty()
