"""Scores documents with a unigram model over the pieces of an existing subword vocabulary.

A text's probability is the sum over all its segmentations into pieces, computed in log space with
the forward algorithm (:mod:`lattice`). The text is normalized to its words, ASCII-lowercased and
each prefixed with a space, followed by an end-of-text marker. Pieces never cross a space, so a
document's lattice is the concatenation of its word lattices, and each distinct word in a chunk is
scored only once.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import Columns, columns_to_numpy
from reeltally.llm.lattice import Lattice, Trie
from reeltally.llm.word_counts import (
    WORD_CHUNK_BYTES,
    WordCounts,
    split_lowercase_words,
)

_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SubwordModel:
    """Natural log probabilities of each piece and of the end-of-text marker."""

    pieces: tuple[bytes, ...]
    weights: np.ndarray
    end_weight: float

    @classmethod
    def of(
        cls, frequencies: Mapping[bytes, float], end_prob: float = 1e-3
    ) -> "SubwordModel":
        """Build a model from piece frequencies, adding missing bytes at the lowest frequency."""
        min_frequency = min(frequencies.values(), default=1.0)
        frequencies = {bytes([byte]): min_frequency for byte in range(256)} | dict(
            frequencies
        )
        values = np.array(list(frequencies.values()))
        weights = np.log(values / values.sum() * (1 - end_prob))
        return cls(tuple(frequencies), weights, float(np.log(end_prob)))


def load_vocabulary(path: str | Path) -> SubwordModel:
    """Load a model from the pieces and scores in a SentencePiece file.

    Unigram vocabulary scores are log probabilities. BPE vocabulary scores are integers that only
    rank the pieces by frequency, so they are converted to probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        frequencies = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    else:
        frequencies = np.exp(scores)
    pieces = (
        processor.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for piece_id in ids
    )
    return SubwordModel.of(dict(zip(map(str.encode, pieces), frequencies)))


def adapt_model(
    model: SubwordModel,
    counts: WordCounts,
    steps: int = 2,
    prior_pieces: float = 1000.0,
) -> SubwordModel:
    """Fit the weights to a corpus by expectation-maximization, keeping the vocabulary fixed.

    ``model`` provides the initial weights and a prior worth ``prior_pieces`` pseudocounts in total.
    """
    prior = prior_pieces * np.exp(np.append(model.weights, model.end_weight))
    words = counts.table.selectExpr("word AS text", "n")
    trie = Trie.of(model.pieces)
    for _ in range(steps):
        e_step = partial(_compute_expected_counts, trie=trie, weights=model.weights)
        expected_counts = corpus.map_partitions(
            words, e_step, "piece int, uses double", _LATTICE_BYTES
        )
        expected_counts = (
            expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        smoothed_counts = (
            np.bincount(*columns_to_numpy(expected_counts, "piece", "uses"), len(prior))
            + prior
        )
        smoothed_counts[-1] += counts.texts
        weights = np.log(smoothed_counts / smoothed_counts.sum())
        model = replace(model, weights=weights[:-1], end_weight=float(weights[-1]))
    return model


def score_documents(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (log10 probability) and per-byte ``perplexity``.

    Scores are always finite because every byte is a piece. A null or empty text is scored as just
    the end-of-text marker, which counts as one byte. Null and duplicate ids are handled by
    :func:`corpus.deduplicate_by_id`, and other columns are ignored.
    """
    trie = Trie.of(model.pieces)
    weights = model.weights
    end_weight = model.end_weight

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_lowercase_words(chunk["text"])
        word_ids, distinct_words = words.numbered()
        sizes = pc.binary_length(distinct_words).to_numpy() + 1
        marginals = np.zeros(len(distinct_words))
        for batch_slice in arrays.iter_batch_slices(sizes, _LATTICE_BYTES):
            marginals[batch_slice] = _build_lattice(
                distinct_words[batch_slice], trie
            ).marginals(weights)
        log_probs = arrays.sums(marginals[word_ids], words.bounds) + end_weight
        perplexity = np.exp(
            -log_probs / (arrays.sums(sizes[word_ids], words.bounds) + 1)
        )
        return {
            "doc_id": chunk["doc_id"],
            "score": log_probs / np.log(10),
            "perplexity": perplexity,
        }

    schema = "doc_id bigint, score double, perplexity double"
    return corpus.map_chunks(
        corpus.select_texts_by_id(documents), score_chunk, schema, WORD_CHUNK_BYTES
    )


def _build_lattice(words: pa.Array, trie: Trie) -> Lattice:
    prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    return Lattice(*arrays.from_binary(prefixed_words), trie)


def _compute_expected_counts(
    chunks: Iterator[pa.RecordBatch], trie: Trie, weights: np.ndarray
) -> Iterator[Columns]:
    expected_counts = np.zeros(len(weights))
    for chunk in chunks:
        expected_counts += _build_lattice(chunk["text"], trie).expected_uses(
            weights, chunk["n"].to_numpy()
        )
    piece_ids = np.flatnonzero(expected_counts)
    yield {"piece": piece_ids, "uses": expected_counts[piece_ids]}
