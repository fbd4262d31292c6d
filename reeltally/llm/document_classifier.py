"""A document classifier trained on a bounded sample of labelled documents.

The model is a logistic regression on text shape features (word lengths, character classes,
repetition) and on the smoothed log odds of the text's words, estimated from the labelled sample.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import (
    Columns,
    columns_to_numpy,
    materialize_and_clean_shuffle,
)
from reeltally.llm.words import Words, hash_ngrams

_SLOT_BITS = 18
_SLOTS = 1 << _SLOT_BITS
# Pseudocount, in documents, that smooths each word's positive rate towards the base rate.
_WORD_PRIOR = 10.0
# A word whose absolute log odds exceed this threshold is informative on its own.
_INFORMATIVE_THRESHOLD = 2.0
_L2_PENALTY = 1.0
_NEWTON_STEPS = 30

_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_{|}~",
    b"\n",
)


@dataclass(frozen=True)
class Classifier:
    """Log odds per word hash slot, and the regression coefficients with the intercept first."""

    word_odds: np.ndarray
    coefficients: np.ndarray
    base_odds: float


def fit_classifiers(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_samples: int = 20_000,
) -> dict[str, Classifier]:
    """Fit a classifier for each of ``label_cols`` in ``labels``, which has one row per ``doc_id``.

    Labels range from 0 to 1, or are null if unknown. All classifiers train on the same sample of
    at most ``max_samples`` documents, selected by a hash of their id. A classifier trained without
    labels scores every text as 0.
    """
    label_array = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(np.nan)) for name in label_cols)
    )
    # Pre-filter with 2x oversampling so that the single task running the limit gets few rows.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)
    candidates = labels.filter(sample_key * labels.count() <= 2 * max_samples)
    sampled_labels = candidates.orderBy(sample_key).limit(max_samples)
    sampled_labels = F.broadcast(
        sampled_labels.select("doc_id", label_array.alias("labels"))
    )
    sample = materialize_and_clean_shuffle(
        corpus.select_texts_by_id(documents).join(sampled_labels, "doc_id")
    )

    # Labelled document count and label sum per label column and slot. The last slot holds totals.
    counts = np.zeros((len(label_cols), 2, _SLOTS + 1))
    count_words = partial(_count_words, shape=counts.shape)
    partial_counts = corpus.map_partitions(sample, count_words, "cell bigint, n double")
    counts.put(
        *columns_to_numpy(
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow(),
            "cell",
            "n",
        )
    )

    extract_features = partial(_leave_one_out_features, counts=counts)
    schema = "doc_id bigint, column int, label double, features array<double>"
    rows = (
        corpus.map_partitions(sample, extract_features, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    classifiers = {}
    for column, (name, (doc_counts, label_sums)) in enumerate(zip(label_cols, counts)):
        train_rows = rows.filter(pc.equal(rows["column"], column))
        base_rate = _base_rate(doc_counts, label_sums)
        classifiers[name] = Classifier(
            _word_log_odds(doc_counts[:-1], label_sums[:-1], base_rate).astype(
                np.float32
            ),
            (
                _fit_logistic_regression(
                    *columns_to_numpy(train_rows, "features", "label"),
                    _logit(base_rate),
                )
                if len(train_rows)
                else np.zeros(1)
            ),
            float(_logit(base_rate)),
        )
    return classifiers


def score_log_odds(
    documents: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Replace ``text`` with one column per classifier: the log odds relative to the base rate."""
    passthrough_schema = documents.drop("text").schema

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = _Texts.of(chunk["text"])
        scores = {
            name: (
                texts.features(model.word_odds[texts.slots]) * model.coefficients
            ).sum(axis=1)
            for name, model in classifiers.items()
        }
        return {name: chunk[name] for name in passthrough_schema.names} | scores

    schema = ", ".join(
        [passthrough_schema.toDDL(), *(f"`{name}` double" for name in classifiers)]
    )
    return corpus.map_chunks(documents, score_chunk, schema)


@dataclass(frozen=True)
class _Texts:
    """Shape features and distinct word hash slots for each text in a batch."""

    shape: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Texts":
        words = Words.of(texts)
        hashes = words.hashes()
        word_counts = np.maximum(words.counts, 1)
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)
        slots, offsets = arrays.sort_unique_lists(slots, words.bounds)

        n_bigrams = np.maximum(words.counts - 1, 0)
        starts = arrays.concat_ranges(words.bounds[:-1], n_bigrams)
        bigram_offsets = arrays.sizes_to_offsets(n_bigrams)
        adjacent_repeats = arrays.sums(
            hashes[starts] == hashes[starts + 1], bigram_offsets
        )
        bigram_hashes = hash_ngrams(hashes, 2)[starts].astype(np.uint32)
        duplicate_bigrams = n_bigrams - np.diff(
            arrays.sort_unique_lists(bigram_hashes, bigram_offsets)[1]
        )

        byte_to_class = np.zeros(256, np.uint8)
        for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
            byte_to_class[list(characters)] = class_id
        classes = byte_to_class.take(words.data)
        positions = np.flatnonzero(classes > 0)
        classes, class_offsets = classes[positions], np.searchsorted(
            positions, words.byte_bounds
        )
        totals = [
            arrays.sums(words.ends - words.starts, words.bounds),
            *(np.diff(offsets), adjacent_repeats, duplicate_bigrams),
            *(
                arrays.sums(classes == class_id + 1, class_offsets)
                for class_id in range(byte_to_class.max())
            ),
        ]
        shape = [
            np.log1p(words.counts),
            *(np.log1p(total / word_counts) for total in totals),
        ]
        return cls(np.column_stack(shape), slots, offsets)

    def features(self, log_odds: np.ndarray) -> np.ndarray:
        """Build the feature matrix: intercept, shape features and aggregated per-slot log odds."""
        mean = arrays.sums(log_odds, self.bounds) / np.maximum(np.diff(self.bounds), 1)
        columns = [np.ones(len(mean)), self.shape, mean]
        for signed_log_odds in (log_odds, -log_odds):
            excess = np.maximum(signed_log_odds - _INFORMATIVE_THRESHOLD, 0)
            columns.append(arrays.reduce_lists(np.maximum, excess, self.bounds))
            columns.append(np.log1p(arrays.sums(excess, self.bounds)))
        return np.column_stack(columns)


def _label_matrix(chunk: pa.RecordBatch) -> np.ndarray:
    """Return the labels as a matrix of shape (label columns, documents)."""
    return arrays.from_lists(chunk["labels"])[0].reshape(len(chunk), -1).T


def _count_words(
    chunks: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> Iterator[Columns]:
    counts = np.zeros(shape)
    for chunk in chunks:
        texts = _Texts.of(chunk["text"])
        for label_stats, labels in zip(counts, _label_matrix(chunk)):
            for sums, values in zip(
                label_stats, (~np.isnan(labels), np.nan_to_num(labels))
            ):
                slot_weights = np.repeat(values, np.diff(texts.bounds))
                sums += np.append(
                    np.bincount(texts.slots, slot_weights, _SLOTS), values.sum()
                )
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "n": counts.take(cells)}


def _leave_one_out_features(
    chunks: Iterator[pa.RecordBatch], counts: np.ndarray
) -> Iterator[Columns]:
    """Yield features for each labelled document, excluding that document from the word counts."""
    for chunk in chunks:
        texts = _Texts.of(chunk["text"])
        for column, ((doc_counts, label_sums), labels) in enumerate(
            zip(counts, _label_matrix(chunk))
        ):
            has_label = ~np.isnan(labels)
            sizes = np.diff(texts.bounds)
            log_odds = _word_log_odds(
                doc_counts[texts.slots] - np.repeat(has_label, sizes),
                label_sums[texts.slots] - np.repeat(np.nan_to_num(labels), sizes),
                _base_rate(doc_counts, label_sums),
            )
            yield {
                "doc_id": chunk["doc_id"].filter(has_label),
                "column": np.full(has_label.sum(), column),
                "label": labels[has_label],
                "features": list(texts.features(log_odds)[has_label]),
            }


def _logit(rate: np.ndarray | float) -> np.ndarray:
    return np.log(rate / (1 - rate))


def _base_rate(doc_counts: np.ndarray, label_sums: np.ndarray) -> float:
    return (label_sums[-1] + 1) / (doc_counts[-1] + 2)


def _word_log_odds(
    doc_counts: np.ndarray, label_sums: np.ndarray, base_rate: float
) -> np.ndarray:
    return _logit(
        (label_sums + _WORD_PRIOR * base_rate) / (doc_counts + _WORD_PRIOR)
    ) - _logit(base_rate)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, offset: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression on standardized features with damped Newton steps."""
    features = np.stack(features)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    mean[0], std[0] = 0, 1
    scaled, weights = (features - mean) / std, np.zeros(len(mean))

    def loss(weights: np.ndarray) -> float:
        logits = offset + scaled @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _L2_PENALTY * weights @ weights / 2

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -offset - scaled @ weights))
        hessian = (scaled.T * probs * (1 - probs)) @ scaled + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, scaled.T @ (labels - probs) - _L2_PENALTY * weights
        )
        weights = min((weights + step / 4**exponent for exponent in range(4)), key=loss)
    weights = weights / std
    weights[0] -= weights @ mean
    return weights
