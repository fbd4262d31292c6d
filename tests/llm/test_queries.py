"""Test the query entry points on the sample dataset and the pipeline on synthetic cases."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reeltally.llm import queries, reference_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    index_by_id,
    make_corpus_df,
    generate_text,
    collect_by_doc_id,
)
from tests.support import assert_same_rows, create_dataframe, collect_row_counts


def write_corpus_dataset(data_dir, rows, items=()):
    ids = [doc_id for doc_id, _ in rows]
    texts = pa.array([text for _, text in rows], pa.string())
    documents = {"doc_id": pa.array(ids, pa.int64()), "text": texts}
    documents |= dict.fromkeys(
        ["lang", "source", *CONFLICTING_COLUMNS], pa.nulls(len(ids), pa.string())
    )
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    benchmark = [pa.array(range(len(items)), pa.int64()), pa.array(items, pa.string())]
    pq.write_table(
        pa.table(benchmark, ["item_id", "text"]), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def assign_folds(ids, n_folds):
    return [zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in ids]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, reference_sql.SUBSTRING_DEDUP_SQL),
        (queries.jaccard_components, reference_sql.JACCARD_COMPONENTS_SQL),
    ],
    ids=["substrings", "jaccard"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    result_df = query(spark, sample)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_digest_hashes_kept_words_joined_by_single_spaces(spark, tmp_path):
    data_dir = write_corpus_dataset(
        tmp_path, [(1, "\n a\tb  c \n\x0bd\xa0e\r"), (2, None)]
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in ("a b c d\xa0e", "")
    ]
    actual = collect_by_doc_id(queries.substring_dedup(spark, data_dir), "kept_sha256")
    assert actual == {1: (digests[0],), 2: (digests[1],)}


def test_classifier_is_accurate_on_held_out_documents(
    spark, sample_documents, sample_labels, tmp_path
):
    held_out = sample_labels.index % 3 == 0
    sample_documents.to_parquet(tmp_path / "documents.parquet", index=True)
    sample_labels[~held_out].to_parquet(tmp_path / "labels.parquet", index=True)
    predictions = (
        queries.document_quality(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    test_set = sample_labels[held_out].join(predictions)
    assert ((test_set.quality_score > 0.5) == test_set.quality).mean() > 0.95
    assert (test_set.kept == (test_set.quality > test_set.toxic)).mean() > 0.92


def test_rules_keep_clean_and_reject_low_quality_documents(
    spark, sample, sample_labels
):
    results = sample_labels.join(
        queries.rule_verdicts(spark, sample).toPandas().set_index("doc_id")
    )
    assert not results[results.base_failed].kept.any()
    assert (
        results.query("quality == 1 and toxic == 0 and not base_failed").kept.mean()
        > 0.98
    )
    assert results.query("quality == 0").kept.mean() < 0.05


def test_language_id_is_accurate_on_held_out_documents(spark, sample, sample_documents):
    predictions = sample_documents.join(
        queries.language_id(spark, sample).toPandas().set_index("doc_id")
    )
    assert predictions.held_out.tolist() == [
        fold == 2 for fold in assign_folds(predictions.index, 4)
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_held_out_low_quality_documents_have_higher_perplexity(
    spark, sample, sample_labels
):
    scores = queries.language_model_scores(spark, sample).toPandas().set_index("doc_id")
    assert scores.held_out.tolist() == [
        fold == 0 for fold in assign_folds(scores.index, 10)
    ]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    low_quality_ppl, high_quality_ppl = (
        sample_labels.join(scores)
        .query("held_out")
        .groupby("quality")
        .perplexity.mean()
    )
    assert low_quality_ppl > high_quality_ppl


def test_shard_assignments_report_document_size_and_checksum(
    spark, sample, sample_documents
):
    assignments_df = queries.balanced_shards(spark, sample)
    texts = sample_documents.text.str.encode("utf-8").items()
    expected = {doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts}
    assert collect_by_doc_id(assignments_df, "size", "text_crc32") == expected
    assert set(collect_row_counts(assignments_df, "shard", "law")) == {
        (shard, "bytes") for shard in range(40)
    }


@pytest.mark.parametrize(
    "query",
    [queries.language_id, queries.benchmark_contamination, queries.packed_sequences],
)
def test_query_handles_invalid_utf8(spark, tmp_path, query):
    data_dir = write_corpus_dataset(tmp_path, [], [generate_text("item", 20)])
    # Synthetic text with deliberately invalid UTF-8 bytes.
    text = pa.array([b"caf\xe9 \xff\xfe au lait"]).view(pa.string())
    documents = pa.table({"doc_id": [1], "text": text, "lang": ["fr"]})
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert collect_row_counts(query(spark, data_dir), "doc_id") == {(1,): 1}


def test_line_dedup_counts_removed_lines(spark, tmp_path):
    data_dir = write_corpus_dataset(
        tmp_path, [(1, "a b c d\nown"), (2, "d c b a e\nother\nown"), (3, None)]
    )
    actual = collect_by_doc_id(
        queries.line_dedup(spark, data_dir), "n_removed_lines", "text"
    )
    assert actual == {1: (0, "a b c d\nown"), 2: (2, "other"), 3: (0, None)}


def test_line_dedup_stage_updates_n_chars(spark):
    rows = [(1, "menu\né", 6), (2, "menu\nèè", 7), (3, "menu", 4)]
    documents_df = create_dataframe(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    cleaned_df = corpus_pipeline.drop_repeated_lines(spark, documents_df, "")
    assert cleaned_df.dtypes == documents_df.dtypes
    assert collect_row_counts(cleaned_df) == {(1, "menu\né", 6): 1, (2, "èè", 2): 1}


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text("item", 30)
    footer = generate_text("footer", 300)
    original = generate_text("original", 200)
    rows = [
        (1, f"{original}\n{footer}"),
        *[(2, f"{generate_text('second', 30)}\n{footer}")] * 2,
        (3, generate_text("junk", 50).upper()),
        (4, f"{original}\n{footer}"),
        (5, f"{original} {footer} and more"),
        (6, f"{generate_text('before', 40)} {item}"),
        (7, generate_text("long", 3000)),
        *[(8, None), (9, ""), (None, generate_text("nameless", 50))],
    ]
    packed = corpus_pipeline.run(
        spark, write_corpus_dataset(tmp_path, rows, [item])
    ).toPandas()
    token_counts = packed.groupby("doc_id").length.sum()
    assert token_counts.index.tolist() == [1, 2, 7] and token_counts[2] < 200
    assert packed.groupby("sequence_id").length.sum().max() == 2048


@pytest.fixture
def odd_input():
    """Return rows with null, blank, very long and duplicate texts, and null and duplicate ids."""
    duplicate_text = generate_text("twin", 40)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text("long", 60_000)),
        (5, duplicate_text),
        (6, duplicate_text),
    ]
    return [
        *rows,
        *[(7, generate_text("item", 30))] * 2,
        (None, generate_text("nameless", 30)),
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [4, 5, 6, 7, 7, None]),
        ("line_dedup", [1, 2, 3, 4, 5, 7]),
        ("jaccard_join", [1, 2, 3, 4, 5, 7]),
        ("decontamination", [1, 2, 3, 4, 5, 6]),
    ],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, odd_input, name, kept
):
    documents_df = make_corpus_df(spark, odd_input).withColumn(
        "lang", F.lit(None).cast("string")
    )
    data_dir = write_corpus_dataset(tmp_path, [], [generate_text("item", 30), None])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, data_dir)
    assert result_df.dtypes == documents_df.dtypes
    passthrough_values = *["clash"] * len(CONFLICTING_COLUMNS), None
    assert collect_row_counts(result_df) == Counter(
        (doc_id, dict(odd_input)[doc_id], *passthrough_values) for doc_id in kept
    )


def test_packing_stage_handles_edge_case_rows_in_isolation(spark, odd_input):
    packed = corpus_pipeline.pack(
        spark, make_corpus_df(spark, odd_input), ""
    ).toPandas()
    token_counts = packed.groupby("doc_id").length.sum()
    assert token_counts.index.tolist() == list(index_by_id(odd_input))
    assert (
        token_counts[1] == token_counts[2] == 1
        and token_counts[5] == token_counts[6]
        and token_counts[4] > 60_000
    )
    assert packed.groupby("sequence_id").length.sum().max() == 2048


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_dataset(tmp_path, [])).isEmpty()
