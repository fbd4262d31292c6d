"""Text metrics, implemented as built-in Spark expressions over a text and its words.

Each runs in time linear in the text length, or in the time needed to sort its words.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.llm.corpus import let
from reeltally.llm.words import WHITESPACE, WORD_PATTERN

REPEAT_WINDOW = 8


def n_words(text: Column, words: Column) -> Column:
    """Count all words."""
    return F.size(words)


def word_chars(text: Column, words: Column) -> Column:
    """Count the code points in all words."""
    return F.length(F.concat_ws("", words))


def n_symbols(text: Column, words: Column) -> Column:
    """Count characters that are typical of markup and spam."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def n_lines(text: Column, words: Column) -> Column:
    """Count non-blank lines."""
    return F.size(_lines(text))


def n_dup_lines(text: Column, words: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(
        _lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def n_repeat_words(text: Column, words: Column) -> Column:
    """Count words covered by any 8-gram that repeats within the text, compared by 64-bit hash."""

    def count_repeated_words(window_hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(window_hashes)) == F.size(window_hashes)
        return F.when(all_distinct, 0).otherwise(
            let(_find_duplicate_window_starts(window_hashes), _covered_words)
        )

    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(_window_hashes(words), count_repeated_words)
    )


def n_echoed_words(text: Column, words: Column) -> Column:
    """Count words that equal the previous word."""
    return F.size(F.filter(words, lambda word, index: word == F.get(words, index - 1)))


def n_shouted_words(text: Column, words: Column) -> Column:
    """Count words that start with two uppercase letters and contain no lowercase letters."""
    return _count_words(text, rf"\p{{Lu}}{{2}}[^\p{{Ll}}{WHITESPACE}]*+")


def n_letterless_words(text: Column, words: Column) -> Column:
    """Count words that contain no letters."""
    return _count_words(text, rf"[^\p{{L}}{WHITESPACE}]++")


MEASURES = {
    measure.__name__: measure
    for measure in (
        *(n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words),
        *(n_echoed_words, n_shouted_words, n_letterless_words),
    )
}


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_words(text: Column, pattern: str) -> Column:
    padded_text = F.concat(F.lit(" "), text, F.lit(" "))
    return F.regexp_count(padded_text, F.lit(rf"\s{pattern}(?=\s)"))


def _window_hashes(words: Column) -> Column:
    """Hash each window by repeatedly doubling the n-gram size. Requires at least one full window."""
    ngrams, ngram_size = words, 1
    while ngram_size < REPEAT_WINDOW:
        ngrams = _hash_ngram_pairs(ngrams, ngram_size)
        ngram_size *= 2
    return F.slice(ngrams, 1, F.size(words) - (REPEAT_WINDOW - 1))


def _hash_ngram_pairs(ngrams: Column, offset: int) -> Column:
    def hash_pairs(values: Column) -> Column:
        return F.transform(
            values,
            lambda ngram, index: F.xxhash64(ngram, F.get(values, index + offset)),
        )

    return let(ngrams, hash_pairs)


def _find_duplicate_window_starts(window_hashes: Column) -> Column:
    """Return the start positions of windows that occur more than once, in ascending order."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, index - 1).hash,
                F.get(sorted_windows, index + 1).hash,
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    indexed_windows = F.transform(
        window_hashes, lambda h, start: F.struct(h.alias("hash"), start.alias("start"))
    )
    return let(F.sort_array(indexed_windows), get_duplicate_starts)


def _covered_words(starts: Column) -> Column:
    def get_non_overlapping_length(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, get_non_overlapping_length),
        F.lit(0),
        lambda acc, x: acc + x,
    )
