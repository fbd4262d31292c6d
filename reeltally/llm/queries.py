"""Queries that run each operator with production settings, given a session and a dataset folder.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text). Texts and token ids are
reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import corpus, quality_rules, subword_model
from reeltally.llm.decontamination import flag_contaminated
from reeltally.llm.jaccard_join import cluster_similar_documents
from reeltally.llm.language_id import identify_languages, train_language_model
from reeltally.llm.line_dedup import repeated_lines, remove_lines
from reeltally.llm.packing import pack_pieces
from reeltally.llm.quality_classifier import classify_documents
from reeltally.llm.sharding import assign_shards
from reeltally.llm.substring_dedup import remove_duplicate_spans
from reeltally.llm.tokenizing import tokenize_into_pieces
from reeltally.llm.word_counts import count_words, compute_unigram_scores

SHARDS = 40
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path section.
    """
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = classify_documents(
        documents, labels, ["quality", "toxic"], F.col("source"), F.col("lang")
    )
    return scored.selectExpr(
        "doc_id",
        "quality.probability >= 0.5 AND toxic.probability <= 0.5 AS kept",
        "quality.probability AS quality_score",
        "toxic.probability AS toxic_score",
        "quality.evidence",
        "quality.host_rate",
        "quality.path_rate",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences duplicated in the corpus and return word counts and text digests."""
    cleaned = remove_duplicate_spans(read_table(spark, folder, "documents"), window=35)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, a too-short-or-repetitive flag and a keep flag."""
    measure_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    documents = corpus.select_id_and_text(read_table(spark, folder, "documents"))
    measures = {name: F.col(name) for name in measure_names}
    base_failed = quality_rules.TOO_SHORT.rejects(
        measures
    ) | quality_rules.REPETITIVE.rejects(measures)
    return quality_rules.apply_rules(documents, report=measure_names).select(
        "document.doc_id",
        *measure_names,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove and count each document's near-duplicates of earlier lines, at 80% similarity."""
    documents = corpus.select_id_and_text(read_table(spark, folder, "documents"))
    duplicate_lines = repeated_lines(documents, percent=80)
    removed_counts = duplicate_lines.groupBy("doc_id").agg(
        F.count("*").alias("n_removed_lines")
    )
    cleaned = remove_lines(documents, duplicate_lines).join(
        removed_counts, "doc_id", "left"
    )
    return cleaned.fillna(0, "n_removed_lines").select(
        "doc_id", "n_removed_lines", "text"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and degree, at 80% Jaccard similarity of 5-word shingles."""
    return cluster_similar_documents(
        read_table(spark, folder, "documents"), shingle_words=5, percent=80
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards of nearly equal byte size.

    Changing the shard count recomputes all boundaries, so ``grown_shard`` is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    assignments = assign_shards(
        read_table(spark, folder, "documents"), SHARDS, carry=[checksum]
    )
    return assignments.selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "CAST(NULL AS int) AS grown_shard"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under word and subword models, with 10% held out."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(10) == 0
    counts = count_words(corpus.select_texts_by_id(documents).filter(~held_out))
    vocabulary = subword_model.load_vocabulary(
        corpus.tokenizer_file(SCORING_VOCABULARY)
    )
    subword_scores = subword_model.score_documents(
        documents, subword_model.adapt_model(vocabulary, counts)
    )
    scores = compute_unigram_scores(documents, counts).join(subword_scores, "doc_id")
    return scores.select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack their pieces into sequences of 2,048 tokens."""
    return packing_plan(read_table(spark, folder, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence assignment, with a checksum in place of its token ids."""
    tokenizer_path = corpus.tokenizer_file(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two substitutions."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
