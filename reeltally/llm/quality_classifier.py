"""Document classification from text and site-level priors, using hierarchical empirical Bayes.

Each host's label rate varies around a global rate, and each path's rate varies around its host's.
The variance at each level is estimated from the corpus by the method of moments on grouped sums.
It controls shrinkage: how many documents a site needs before its own mean outweighs its parent's.
A document's prior is the leave-one-out posterior rate of its path, and the text classifier's
evidence is added to the log odds of that prior.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm import corpus
from reeltally.llm.corpus import materialize_and_clean_shuffle
from reeltally.llm.document_classifier import fit_classifiers, score_log_odds
from reeltally.operators.joins import lookup, lookup_skewed

# Bounds on prior strength, as document pseudo-counts. The upper bound applies if sites don't differ.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e12
# Clip site priors so that text evidence can always override them.
_MAX_RATE = 0.995


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if parsing fails."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def extract_section(url: Column) -> Column:
    """Return the first directory in the URL's path, or an empty string for top-level pages."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify_documents(
    documents: DataFrame,
    labels: DataFrame,
    names: Sequence[str],
    host: Column,
    path: Column,
    most_labelled: int = 20_000,
) -> DataFrame:
    """Return each document's ``doc_id`` and one prediction struct per label in ``names``.

    Each struct is named after a 0/1 column of ``labels`` and holds the text ``evidence`` in log
    odds, the ``host_rate``, the ``path_rate`` and the label's ``probability``. The classifier is
    trained on at most ``most_labelled`` documents. Site rates use all documents, falling back to
    the text classifier's prediction for unlabelled ones.

    Null labels are treated as unknown, and multiple labels for a document are averaged. With no
    labels at all, every probability is 0.5. Null text is treated as empty, and a null host or path
    is an ordinary grouping key. Null and duplicate IDs are handled as in
    :func:`corpus.deduplicate_by_id`.
    """
    label_cols = [f"label{index}" for index in range(len(names))]
    means = (
        F.avg(F.col(name).cast("double")).alias(col)
        for name, col in zip(names, label_cols)
    )
    doc_labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*means)
    doc_labels = materialize_and_clean_shuffle(
        doc_labels.dropna("all", subset=label_cols)
    )

    docs_with_site = corpus.deduplicate_by_id(documents).select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
    )
    classifiers = fit_classifiers(docs_with_site, doc_labels, label_cols, most_labelled)
    text_scores = score_log_odds(
        docs_with_site, {f"{col}_evidence": model for col, model in classifiers.items()}
    )
    predictions = scored = materialize_and_clean_shuffle(
        text_scores.join(doc_labels, "doc_id", "left")
    )

    for col, classifier in classifiers.items():
        evidence = F.col(f"{col}_evidence")
        soft_label = F.coalesce(col, _sigmoid(evidence + classifier.base_odds))
        prior = F.greatest(F.least("path_rate", F.lit(_MAX_RATE)), F.lit(1 - _MAX_RATE))
        probability = _sigmoid(evidence + F.log(prior / (1 - prior))).alias(
            "probability"
        )
        prediction = F.struct(
            evidence.alias("evidence"), "host_rate", "path_rate", probability
        )
        predictions = with_site_rates(predictions, soft_label, scored).withColumn(
            col, prediction
        )
    return predictions.select(
        "doc_id", *(F.col(col).alias(name) for name, col in zip(names, label_cols))
    )


def with_site_rates(
    df: DataFrame, value: Column, materialized_df: DataFrame | None = None
) -> DataFrame:
    """Add ``host_rate`` and ``path_rate``, the leave-one-out posterior means of ``value``.

    ``df`` must have ``host`` and ``path`` columns. ``materialized_df`` optionally provides the same
    rows in a form that is cheaper to read.
    """
    row_value = value.cast("double")
    site_stats, path_prior = _aggregate_site_stats(
        df if materialized_df is None else materialized_df, row_value
    )
    stat_cols = ["path_n", "path_total", "elsewhere", "certainty"]
    path_n, path_total, host_mean, host_strength = map(F.col, stat_cols)
    n, total = path_n - 1, path_total - row_value

    # Combine the path's variance around its host with the uncertainty of the host estimate.
    strength = 1 / (1 / path_prior + 1 / host_strength)
    shrinkage = path_prior / (n + path_prior)
    rates = {
        "host_rate": (host_strength * host_mean + shrinkage * total)
        / (host_strength + shrinkage * n),
        "path_rate": (strength * host_mean + total) / (strength + n),
    }
    join_key = F.struct("host", "path").alias("_site")
    joined = lookup_skewed(
        df.select("*", join_key), site_stats.select(join_key, *stat_cols), "_site"
    )
    return joined.withColumns(rates).drop("_site", *stat_cols)


def _aggregate_site_stats(df: DataFrame, value: Column) -> tuple[DataFrame, float]:
    """Return per-path statistics and the strength of a host's rate as the prior for its paths.

    ``elsewhere`` is the host rate estimated from the global rate and the host's other paths, and
    ``certainty`` is its effective sample size. A path's weight in the host estimate never exceeds
    the prior strength, regardless of its size.
    """
    aggs = (
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.sum(value**2).alias("squares"),
    )
    paths = materialize_and_clean_shuffle(df.groupBy("host", "path").agg(*aggs))
    hosts = paths.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in paths.columns[2:])
    )
    global_rate = paths.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    host_prior = _estimate_prior_strength(hosts, [])
    path_prior = _estimate_prior_strength(paths, ["host"])

    shrinkage = path_prior / (F.col("n") + path_prior)
    weighted_n = shrinkage * F.col("n")
    weighted_total = shrinkage * F.col("total")
    host_totals = paths.groupBy("host")
    host_totals = host_totals.agg(
        F.sum(weighted_n).alias("votes"), F.sum(weighted_total).alias("approval")
    )
    host_strength = F.col("votes") - weighted_n + host_prior
    site_stats = lookup(paths, host_totals, "host", match_nulls=True).select(
        "host",
        "path",
        F.col("n").alias("path_n"),
        F.col("total").alias("path_total"),
        (
            (F.col("approval") - weighted_total + host_prior * global_rate)
            / host_strength
        ).alias("elsewhere"),
        host_strength.alias("certainty"),
    )
    return materialize_and_clean_shuffle(site_stats), path_prior


def _estimate_prior_strength(site_stats: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the ratio of within-site to between-sibling-site variance, as in one-way ANOVA."""
    parent_stats = site_stats.groupBy(*parent_keys).agg(
        F.expr("sum(squares - total * total / n) AS within"),
        F.expr("sum(n - 1) AS within_freedom"),
        F.expr("sum(total * total / n) - sum(total) * sum(total) / sum(n) AS between"),
        F.expr("count(*) - 1 AS between_freedom"),
        F.expr("sum(n) - sum(double(n) * n) / sum(n) AS weight"),
    )
    totals = parent_stats.drop(*parent_keys).groupBy().sum().first()
    ss_within, dof_within, ss_between, dof_between, weight = totals
    if not dof_within or not weight:
        return _STRONGEST_PRIOR
    within_variance = ss_within / dof_within
    between_variance = (ss_between - dof_between * within_variance) / weight
    if between_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(within_variance / between_variance, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
