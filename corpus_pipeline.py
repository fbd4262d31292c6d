"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All
stages except the last preserve the input columns. The first stage drops null and empty texts. From
the second stage on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by
``doc_id``. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.corpus import deduplicate_by_id, materialize_and_clean_shuffle
from reeltally.llm.decontamination import find_benchmark_overlaps
from reeltally.llm.jaccard_join import cluster_similar_documents
from reeltally.llm.line_dedup import repeated_lines, remove_lines
from reeltally.llm.quality_rules import filter_passing_documents
from reeltally.llm.queries import packing_plan, read_table
from reeltally.sources.scratch import new_scratch_path, scratch_scope


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules.

    Null and empty texts count as too short. Each row is evaluated independently of its ID.
    """
    return filter_passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines similar to an earlier line, and drop documents left empty as a result.

    The first occurrence by ID and position is kept. Texts without words pass through unchanged.
    """
    cleaned_df = remove_lines(docs, repeated_lines(docs), keep_emptied=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts without words never match another document and are kept.
    """
    return _exclude_documents(
        docs, cluster_similar_documents(docs).filter("component_id != doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the dataset's benchmark.

    Texts without words are kept. If the benchmark is empty, all texts are kept.
    """
    return _exclude_documents(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences.

    A null or empty text yields only the end-of-text token. A text longer than one sequence is
    split across several.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each stage's output to Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, df, sf_dir).write.parquet(output_path)
        df = spark.read.parquet(output_path)
    return df


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_id(docs)
    ids_df = materialize_and_clean_shuffle(excluded_df.select("doc_id"))
    return deduped_df.join(
        ids_df, deduped_df["doc_id"] == ids_df["doc_id"], "left_anti"
    )
