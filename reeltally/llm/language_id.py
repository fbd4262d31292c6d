"""Span-level language identification.

Each word is scored by naive Bayes over its character n-grams, considering only the languages that
use the word's script. The Viterbi algorithm then finds the best label sequence for a text's words,
with a penalty for every language switch. As a result, a loanword takes the label of its context,
while a sentence in another language becomes a separate span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import Columns, columns_to_numpy
from reeltally.llm.scripts import NO_LETTER, NUM_SCRIPTS, script_table
from reeltally.llm.words import Words

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# A model has one weight per hash slot and language, so this caps its size at 128 MB.
MAX_LANGUAGES = 256
_SLOT_BITS = 17
_SLOTS = 1 << _SLOT_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Smoothing weight of the background distribution, the average over all languages.
_SMOOTHING = 0.01
# Minimum fraction of a language's words that must be in a script for it to count as using it.
_MIN_SCRIPT_FRACTION = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log weights for each n-gram hash slot and usage flags for each script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the n-gram and script counts of ``text`` in rows that have a ``lang``."""
    labelled = documents.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    language_rows = (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds {MAX_LANGUAGES} languages at most")
    languages = tuple(sorted(row.lang for row in language_rows))

    count_features = partial(
        _count_features, languages=languages, scripts=script_table()
    )
    texts = corpus.replace_invalid_utf8(labelled)
    schema = "feature int, language int, n double"
    partial_counts = corpus.map_partitions(
        texts, count_features, schema, 4 * corpus.CHUNK_BYTES
    )
    totals = (
        partial_counts.groupBy("feature", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    feature, language, n = columns_to_numpy(totals, "feature", "language", "n")
    counts = np.zeros((_SLOTS + NUM_SCRIPTS, max(len(languages), 1)))
    counts[feature, language] = n

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1) for part in np.split(counts, [_SLOTS])
    )
    background = ngram_freqs.mean(axis=1, keepdims=True) + 1 / _SLOTS
    weights = np.log(ngram_freqs + _SMOOTHING * background) - np.log(background)
    uses_script = script_freqs >= _MIN_SCRIPT_FRACTION
    uses_script[~uses_script.any(axis=1)] = True
    return LanguageModel(
        languages or (UNDETERMINED,), weights.astype(np.float32), uses_script
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred``, its ``score`` and ``spans`` per row.

    Each span has a ``lang`` and word offsets ``start`` and ``end`` (exclusive). The primary
    language covers the most letters, with ties broken by name. Its score, from 0 to 1, is its
    fraction of the letters, each weighted by the probability of its span's label.

    A text that is null or has no letters is labelled ``und``, with score 0 and no spans, as is
    every text if the model had no training data. Rows are labelled independently from ``text``
    alone, so null or duplicate ids and other columns have no effect.
    """
    return corpus.map_chunks(
        corpus.replace_invalid_utf8(corpus.select_id_and_text(documents)),
        partial(
            _label_chunk, model=model, penalty=switch_penalty, scripts=script_table()
        ),
        "doc_id bigint, lang_pred string, score double,"
        " spans array<struct<lang: string, start: bigint, end: bigint>>",
        corpus.CHUNK_BYTES * 16 // max(len(model.languages), 4),
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize each sequence's total score, minus ``penalty`` per switch.

    Decoding is vectorized across sequences. Rows are sorted by time step and then by descending
    sequence length, so the active sequences always form a contiguous slice.
    """
    sizes = np.diff(offsets)
    n_active = np.cumsum(np.bincount(sizes)[::-1])[::-1][1:]
    step_offsets = arrays.sizes_to_offsets(n_active)
    starts = offsets[:-1][np.argsort(-sizes)]
    order = starts[arrays.concat_ranges(0, n_active)] + arrays.parent_indices(
        step_offsets
    )
    transitions = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            n_active[1:].tolist(),
        )
    )

    trellis = np.ascontiguousarray(scores.take(order, axis=0).T)
    for prev, curr, count in transitions:
        prev_scores = trellis[:, prev : prev + count]
        trellis[:, curr : curr + count] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    labels = trellis.argmax(axis=0)
    row = np.arange(len(order))
    is_self_transition = trellis >= trellis.max(axis=0) - penalty
    for prev, curr, count in reversed(transitions):
        curr_labels = labels[curr : curr + count]
        prev_slice = slice(prev, prev + count)
        np.copyto(
            labels[prev_slice],
            curr_labels,
            where=is_self_transition[curr_labels, row[prev_slice]],
        )
    row[order] = labels
    return row


@dataclass(frozen=True)
class _Spellings:
    """Distinct words as lowercase code points, with zeros for non-letters and word boundaries."""

    points: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    script: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, scripts: np.ndarray) -> "_Spellings":
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.cast(pa.string())), "", " "
        )
        text = arrays.from_binary(padded)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        offsets = arrays.sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        script = scripts[code_points]
        is_letter = script != NO_LETTER
        # In a mixed-script word, the non-Latin script takes precedence.
        main_script = arrays.reduce_lists(np.maximum, script, offsets)
        return cls(
            code_points * is_letter,
            offsets,
            arrays.sums(is_letter, offsets),
            main_script,
        )

    def gram_slots(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash slot of the n-gram at each position, or ``_SLOTS`` if invalid.

        A valid n-gram contains at least one letter and has non-letters only at its ends.
        """
        count = len(self.points)
        code_points = np.append(self.points, np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
        hashes = np.ones(count, np.uint32)
        is_letter = code_points > 0
        valid = is_letter[:count]
        for last in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[last : last + count] << 8
            ) * _HASH_MULTIPLIER
            if last == 1:
                valid = valid | is_letter[1 : count + 1]
            elif last > 1:
                valid = valid & is_letter[last - 1 : last - 1 + count]
            yield np.where(valid, hashes >> (32 - _SLOT_BITS), _SLOTS)


def _count_features(
    chunks: Iterator[pa.RecordBatch], languages: tuple[str, ...], scripts: np.ndarray
) -> Iterator[Columns]:
    """Count a partition's features by language: n-grams per slot, followed by words per script."""
    counts = defaultdict(lambda: np.zeros(_SLOTS + NUM_SCRIPTS))
    for chunk in chunks:
        for language in chunk["lang"].unique().to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            word_ids, vocabulary = Words.of(texts).numbered()
            spellings = _Spellings.of(vocabulary, scripts)
            word_counts = np.bincount(word_ids) * (spellings.letters > 0).astype(float)
            char_weights = np.repeat(word_counts, np.diff(spellings.bounds))
            for slots in spellings.gram_slots():
                counts[language][:_SLOTS] += np.bincount(
                    slots, char_weights, _SLOTS + 1
                )[:_SLOTS]
            counts[language][_SLOTS:] += np.bincount(
                spellings.script, word_counts, NUM_SCRIPTS
            )
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        language_ids = np.full(len(feature_ids), languages.index(language))
        yield {
            "feature": feature_ids,
            "language": language_ids,
            "n": feature_counts[feature_ids],
        }


def _score_words(spellings: _Spellings, model: LanguageModel) -> np.ndarray:
    weights = np.vstack([model.weights, np.zeros_like(model.weights[:1])])
    char_scores = np.zeros((len(spellings.points), weights.shape[1]), np.float32)
    for slots in spellings.gram_slots():
        char_scores += weights.take(slots, axis=0)
    # N-grams of different lengths carry the same evidence, so average to avoid overcounting it.
    scores = arrays.sums(char_scores, spellings.bounds) / _MAX_NGRAM_LENGTH
    return np.where(model.uses_script[spellings.script], scores, -np.inf)


def _label_chunk(
    chunk: pa.RecordBatch, model: LanguageModel, penalty: float, scripts: np.ndarray
) -> Columns:
    words = Words.of(chunk["text"])
    word_ids, vocabulary = words.numbered()
    spellings = _Spellings.of(vocabulary, scripts)
    scores = _score_words(spellings, model).take(word_ids, axis=0)
    labels = viterbi_decode(scores, words.bounds, penalty)
    word_to_doc = arrays.parent_indices(words.bounds)

    spans = arrays.find_run_offsets(word_to_doc, labels)
    doc_idx = word_to_doc[spans[:-1]]
    label = labels[spans[:-1]]
    span_scores = arrays.sums(scores, spans).astype(np.float64)
    label_scores = span_scores[np.arange(len(label)), label]
    confidence = np.exp(label_scores - np.logaddexp.reduce(span_scores, axis=1))
    span_letters = arrays.sums(spellings.letters[word_ids], spans)

    letter_counts, weighted_counts = np.zeros((2, len(chunk), len(model.languages)))
    np.add.at(letter_counts, (doc_idx, label), span_letters)
    np.add.at(weighted_counts, (doc_idx, label), span_letters * confidence)
    primary = letter_counts.argmax(axis=1)
    n_letters = letter_counts.sum(axis=1)
    detected = (n_letters > 0) & (model.languages != (UNDETERMINED,))

    names = pa.array([*model.languages, UNDETERMINED])
    span_mask = detected[doc_idx]
    fields = [
        names.take(label),
        spans[:-1] - words.bounds[doc_idx],
        spans[1:] - words.bounds[doc_idx],
    ]
    span_structs = pa.StructArray.from_arrays(fields, ["lang", "start", "end"]).filter(
        span_mask
    )
    span_offsets = np.searchsorted(doc_idx[span_mask], np.arange(len(chunk) + 1))
    return {
        "doc_id": chunk["doc_id"],
        "lang_pred": names.take(np.where(detected, primary, len(model.languages))),
        "score": detected
        * weighted_counts[np.arange(len(chunk)), primary]
        / np.maximum(n_letters, 1),
        "spans": arrays.to_lists(span_structs, span_offsets),
    }
