"""Exact corpus word counts and the word unigram model used as a baseline for other models.

A text is tokenized into ASCII-lowercased words followed by one end-of-text token.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import Columns, materialize_and_clean_shuffle
from reeltally.llm.words import Words
from reeltally.operators.joins import lookup_skewed

# Larger chunks contain more repeated words, so per-chunk aggregation is more effective.
WORD_CHUNK_BYTES = 4 * corpus.CHUNK_BYTES

_MAX_BROADCAST_WORD_LENGTH = 24


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of each ``word`` and its count ``n``, plus corpus totals."""

    table: DataFrame
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """Total token count, including end-of-text tokens."""
        return self.words + self.texts


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words."""
    return Words.of(pc.ascii_lower(texts))


def count_words(documents: DataFrame) -> WordCounts:
    """Count the words in the ``text`` column. Null text is treated as empty."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        word_ids, vocabulary = split_lowercase_words(chunk["text"]).numbered()
        return {"word": vocabulary, "n": np.bincount(word_ids)}

    texts = documents.select(F.col("text").cast("string"))
    chunk_counts = corpus.map_chunks(
        texts, count_chunk, "word string, n bigint", WORD_CHUNK_BYTES
    )
    counts_df = materialize_and_clean_shuffle(
        chunk_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    return WordCounts(
        counts_df, texts.count(), corpus.total(counts_df, "n"), counts_df.count()
    )


def compute_unigram_scores(
    documents: DataFrame,
    counts: WordCounts,
    smoothing: float = 0.1,
    most_sent: int = 1 << 21,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary) and ``base_score`` per document.

    The score is the log10 probability of the tokens, with ``smoothing`` added to the count of each
    known token and of a single out-of-vocabulary token. Null text is treated as empty. Null and
    duplicate ids are handled as in :func:`corpus.deduplicate_by_id`. Other columns are ignored.

    Short words with a relative frequency above ``1 / most_sent`` are broadcast to every task, so
    the broadcast holds fewer than ``most_sent`` words. All other words are looked up with a join.
    """
    is_frequent = F.col("n") > counts.words // most_sent
    broadcast_counts = counts.table.filter(
        is_frequent & (F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    ).toArrow()
    partial_scores = materialize_and_clean_shuffle(
        corpus.map_chunks(
            corpus.select_texts_by_id(documents),
            partial(
                _score_broadcast_words,
                sent=broadcast_counts.combine_chunks(),
                smoothing=smoothing,
            ),
            "doc_id bigint, words bigint, known bigint, logs double, others array<string>",
            WORD_CHUNK_BYTES,
        )
    )
    remaining_words = partial_scores.select("doc_id", F.explode("others").alias("word"))
    # Use decimals so the sum does not depend on aggregation order.
    log_ratio = F.log10(F.col("n") / smoothing + 1).cast("decimal(18, 15)")
    lookup_scores = lookup_skewed(remaining_words, counts.table, "word").groupBy(
        "doc_id"
    )
    lookup_scores = lookup_scores.agg(
        F.count("*").alias("also_known"), F.sum(log_ratio).cast("double").alias("more")
    )

    vocab_size = counts.distinct_words + (counts.texts > 0) + 1
    oov_log_prob = float(np.log10(smoothing / (counts.tokens + smoothing * vocab_size)))
    end_log_ratio = float(np.log10(counts.texts / smoothing + 1))
    joined = partial_scores.join(lookup_scores, "doc_id", "left").fillna(
        0, ["also_known", "more"]
    )
    return joined.select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.col("also_known") + int(counts.texts > 0)).alias("n_known"),
        (
            (F.col("words") + 1) * oov_log_prob
            + F.col("logs")
            + F.col("more")
            + end_log_ratio
        ).alias("base_score"),
    )


def _score_broadcast_words(
    chunk: pa.RecordBatch, sent: pa.Table, smoothing: float
) -> Columns:
    """Score broadcast words. ``logs`` sums their log10 probability ratios to an unseen word."""
    words = split_lowercase_words(chunk["text"])
    word_ids, vocabulary = words.numbered()
    counts = (
        sent["n"].take(pc.index_in(vocabulary, sent["word"])).fill_null(0).to_numpy()
    )
    is_unmatched = (counts == 0)[word_ids]
    unmatched_offsets = arrays.sizes_to_offsets(arrays.sums(is_unmatched, words.bounds))
    return {
        "doc_id": chunk["doc_id"],
        "words": words.counts,
        "known": words.counts - np.diff(unmatched_offsets),
        "logs": arrays.sums(np.log10(counts / smoothing + 1)[word_ids], words.bounds),
        "others": arrays.to_lists(
            vocabulary.take(word_ids[is_unmatched]), unmatched_offsets
        ),
    }
