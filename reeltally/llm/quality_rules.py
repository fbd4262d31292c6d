"""Rule-based document filtering, with rules ordered by cost and selectivity.

Each rule is profiled on a sample to record its run time and the documents it rejects. Rules are
then ordered greedily by rejections per unit of time among the documents that pass earlier rules.
The cascade is a single CASE expression, so it short-circuits at the first rejection. Rule order
affects the cost and which rule is reported, but never whether a document is rejected. All rules
are evaluated in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.corpus import let
from reeltally.llm.text_measures import MEASURES
from reeltally.llm.words import split_words
from reeltally.operators.reuse import evaluate_once

# Blocklist of common English insults.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "cretin",
        "disgusting",
        "dumbass",
        "idiot",
    ),
    *("imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"),
)

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A rejection predicate over ``text``, ``words`` and the :data:`MEASURES`, accessed by name."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its sampled mean cost in nanoseconds and rejection rate on rows that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def blocklist_rule(
    name: str, blocklist: Sequence[str], min_hits: int = 2, words_per_hit: int = 200
) -> Rule:
    """Build a rule that rejects texts containing too many blocklisted words.

    Rejection requires at least ``min_hits`` matches and at least one per ``words_per_hit`` words.
    """

    def should_reject(m: Measures) -> Column:
        def is_blocked(word: Column) -> Column:
            return F.lower(F.btrim(word, F.lit(""".,;:!?"'()"""))).isin(*blocklist)

        hits = F.size(F.filter(m["words"], is_blocked))
        return hits >= F.greatest(F.lit(min_hits), m["n_words"] / words_per_hit)

    return Rule(name, should_reject)


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"])

STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("repeated_words", lambda m: 100 * m["n_echoed_words"] > 30 * m["n_words"]),
    Rule("shouting", lambda m: 2 * m["n_shouted_words"] > m["n_words"]),
    Rule("few_letters", lambda m: 100 * m["n_letterless_words"] > 40 * m["n_words"]),
    Rule("placeholder", lambda m: m["text"].contains("Lorem ipsum")),
    blocklist_rule("abusive", INSULTS),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Return each row as a ``document`` struct with the measures in ``report`` and ``rejected_by``.

    ``rejected_by`` is null for documents that pass. Rows are evaluated independently, so null or
    duplicate IDs and other columns have no effect. Null text is treated as empty, and a rule that
    evaluates to null does not reject. Reported measures are computed for every row, so rules reuse
    them at no extra cost.
    """
    df, measures = _with_measures(documents, report)
    rejected_by = F.when(F.lit(False), F.lit(""))
    for step in plan_cascade(documents, rules, report, sample_rows):
        rejected_by = rejected_by.when(step.rule.rejects(measures), step.rule.name)
    return df.select("document", *report, rejected_by.alias("rejected_by"))


def filter_passing_documents(
    documents: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    results = apply_rules(documents, rules)
    evaluated = results.select(
        "document", evaluate_once("rejected_by").alias("rejected_by")
    )
    return evaluated.filter("rejected_by IS NULL").select("document.*")


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_rows`` rows and return them in evaluation order."""
    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample, measures = _with_measures(
        documents.select("text").sample(fraction, seed=0), report
    )
    profiles = sample.select(
        F.array(*(_time_rule(rule.rejects(measures)) for rule in rules)).alias("of")
    )
    total_nanos = F.array(
        *(F.sum(F.col("of.nanos")[index]) for index in range(len(rules)))
    )
    patterns = profiles.groupBy("of.rejects").agg(
        F.count("*").alias("rows"), total_nanos.alias("nanos")
    )
    remaining = patterns.collect()

    num_sampled = max(sum(pattern.rows for pattern in remaining), 1)
    costs = {
        index: max(
            sum(pattern.nanos[index] for pattern in remaining) / num_sampled, 1.0
        )
        for index in range(len(rules))
    }
    steps = []
    while costs:
        # Add a pseudo-count of 0.5 so that rules with no rejections are still ranked by cost.
        smoothed_total = sum(pattern.rows for pattern in remaining) + 1
        rejection_rates = {
            index: (sum(p.rows for p in remaining if p.rejects[index]) + 0.5)
            / smoothed_total
            for index in costs
        }
        best = max(costs, key=lambda index: rejection_rates[index] / costs[index])
        steps.append(CascadeStep(rules[best], costs.pop(best), rejection_rates[best]))
        remaining = [pattern for pattern in remaining if not pattern.rejects[best]]
    return steps


def _with_measures(
    documents: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, Measures]:
    """Return the rows with ``words`` and reported measures, plus a name-to-column map for rules."""
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    words = F.col("words")
    measures = {
        name: measure(text, words).cast("bigint") for name, measure in MEASURES.items()
    }
    df = documents.select(F.struct("*").alias("document"))
    df = df.select("document", evaluate_once(split_words(text)).alias("words"))
    df = df.withColumns({name: measures[name] for name in report})
    return df, measures | {name: F.col(name) for name in report} | {
        "text": text,
        "words": words,
    }


def _time_rule(predicate: Column) -> Column:
    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    return let(
        F.struct(
            nano_time().alias("before"),
            predicate.alias("rejects"),
            nano_time().alias("after"),
        ),
        lambda run: F.struct(
            run.rejects.alias("rejects"), (run.after - run.before).alias("nanos")
        ),
    )
