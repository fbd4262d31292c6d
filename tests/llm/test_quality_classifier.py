"""Test the text classifier and site rate estimates on synthetic sites and labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm.quality_classifier import (
    extract_host,
    classify_documents,
    extract_section,
    with_site_rates,
)
from tests.llm.corpora import (
    index_by_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_by_doc_id,
)
from tests.support import create_dataframe, collect_row_counts


def predict_probabilities(documents_df, labels, **options):
    labels = create_dataframe(
        documents_df.sparkSession, labels, "doc_id bigint, good int"
    )
    host = F.expr("if(doc_id BETWEEN 0 AND 999, doc_id % 10, NULL)")
    predictions_df = classify_documents(
        documents_df, labels, ["good"], host, F.lit(None), **options
    )
    return {
        doc_id: prob
        for doc_id, (prob,) in collect_by_doc_id(
            predictions_df, "good.probability"
        ).items()
    }


def test_site_rates_have_lower_error_than_per_site_and_global_means(spark):
    rng, rows = np.random.default_rng(0), []
    for host in range(150):
        host_rate = rng.beta(6, 3)
        for path in range(4):
            path_rate = rng.beta(15 * host_rate, 15 * (1 - host_rate))
            draws = rng.random(rng.choice([2, 4, 60])) < path_rate
            rows += [(host, path, path_rate, float(draw)) for draw in draws]
    df = create_dataframe(spark, rows, "host int, path int, truth double, label double")
    null_site_df = create_dataframe(spark, [(None, None, 0.0, 0.0)], df.schema)
    rates = with_site_rates(df.union(null_site_df), F.col("label")).toPandas()

    assert rates[rates.host.isna()].path_rate.item() == pytest.approx(
        rates.label.mean()
    )
    sites = rates.groupby(["host", "path"]).mean()
    mse = {column: ((sites[column] - sites.truth) ** 2).mean() for column in sites}
    assert mse["path_rate"] < mse["host_rate"]
    assert mse["path_rate"] < min(mse["label"], sites.truth.var()) / 2


def test_classifier_falls_back_to_site_rate_when_text_is_uninformative(spark):
    def is_good(doc_id):
        return (doc_id % 10 < 5) != (doc_id // 10 % 10 == 0)

    def make_text(doc_id):
        if doc_id >= 600:
            return "nothing to tell"
        return (
            generate_text(doc_id, 40)
            if is_good(doc_id)
            else generate_text(doc_id, 40).upper().replace(" ", "!! ")
        )

    rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(1000)),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(is_good(doc_id))) for doc_id in range(100, 900)]
    labels += [(100, 1), (101, None), (None, 1), (77_777, 0)]
    probs = predict_probabilities(
        make_corpus_df(spark, rows), labels, most_labelled=500
    )
    assert probs.keys() == index_by_id(rows).keys() and all(
        0 <= p <= 1 for p in probs.values()
    )
    assert all((probs[doc_id] > 0.5) == is_good(doc_id) for doc_id in range(100))
    assert all(
        (probs[doc_id] > 0.5) == (doc_id % 10 < 5) for doc_id in range(900, 1000)
    )


def test_handles_empty_labels_and_empty_corpus(spark, no_documents):
    assert predict_probabilities(
        make_corpus_df(spark, [(1, "text"), (2, None)]), []
    ) == {1: 0.5, 2: 0.5}
    assert predict_probabilities(no_documents, [(1, 1)]) == {}


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.org/blog/2024/a?x=/y/",
        "http://example.org/a",
        "no url",
        None,
    ]
    urls_df = create_dataframe(spark, [(url,) for url in urls], "url string")
    assert collect_row_counts(
        urls_df.select(extract_host(F.col("url")), extract_section(F.col("url")))
    ) == {
        ("example.org", "blog"): 1,
        ("example.org", ""): 1,
        (None, None): 2,
    }
