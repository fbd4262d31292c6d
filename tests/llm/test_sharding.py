"""Test range partitioning of documents into size-balanced shards."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reeltally.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    index_by_id,
    make_corpus_df,
    make_edge_case_rows,
    collect_by_doc_id,
)
from tests.support import collect_row_counts


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus where a third of the rows share one text and the rest are variable-length pairs."""
    text_expr = "if(id % 3 = 0, repeat('hot', 90), rpad(id DIV 3, 9 + pmod(hash(id DIV 3), 500), 'x'))"
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def test_shards_are_balanced_ranges_despite_hot_key(skewed):
    assignments_df = assign_shards(
        skewed, 10, F.length("text"), carry=[F.length("text").alias("key")]
    )
    rows = sorted(assignments_df.collect(), key=lambda row: (row.key, row.doc_id))
    sizes = Counter()
    counts = Counter(row.shard for row in rows)
    for row in rows:
        sizes[row.shard] += row.size
    assert len(rows) == 30_000
    assert [row[2:4] for row in rows] == [
        (s, slot) for s in range(10) for slot in range(counts[s])
    ]
    assert list(sizes.values()) == pytest.approx([sizes.total() / 10] * 10, rel=0.02)


def test_only_hot_keys_span_shards_regardless_of_partitioning(skewed):
    assignments = collect_row_counts(assign_shards(skewed, 10, carry=["text"]))
    assert (
        collect_row_counts(assign_shards(skewed.repartition(7), 10, carry=["text"]))
        == assignments
    )
    shards_by_text = defaultdict(set)
    for _, _, shard, _, text in assignments:
        shards_by_text[text].add(shard)
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "hot" * 90
    ]


def test_written_shards_contain_each_document_once(spark, tmp_path):
    documents_df = make_corpus_df(spark, make_edge_case_rows())
    expected = index_by_id(make_edge_case_rows())
    write_shards(documents_df, str(tmp_path / "shards"), 40)
    stored = collect_by_doc_id(spark.read.parquet(str(tmp_path / "shards")), "text")
    assert stored == {doc_id: (text,) for doc_id, text in expected.items()}
    sizes = collect_by_doc_id(assign_shards(documents_df, 3, F.lit(None)), "size")
    assert sizes == {
        doc_id: (len((text or "").encode()) + 16,) for doc_id, text in expected.items()
    }


def test_empty_corpus_has_no_shards(no_documents):
    assert assign_shards(no_documents, 4).isEmpty()
