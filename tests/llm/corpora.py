"""Small test corpora. All texts are synthetic, including the abusive and corrupted ones."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

Row = tuple[int | None, str | None]

# Column names that the operators use internally, to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "anchor",
        "block",
        "cell",
        "count",
        "cuts",
        "document",
        "end",
        "host",
        "key",
        "line_no",
    ),
    *(
        "n_words",
        "path",
        "range",
        "row_id",
        "score",
        "shard",
        "size",
        "start",
        "word",
        "words",
    ),
)


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_in((text or "").encode().lower().decode())


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random pseudo-words, such as ``bekadu``."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdklm" for vowel in "aeiu"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[n // 20**i % 20] for i in range(3)) for n in word_ids
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Randomly replace, delete or duplicate words in the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(max(len(words), 1))
        replacements = [generate_text(rng.random(), 1)], [], words[pos : pos + 1] * 2
        words[pos : pos + 1] = rng.choice(replacements)
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[Row]:
    """Build rows with nulls, blanks, unusual characters, long texts and words, and duplicates."""
    shared_text = generate_text("shared", 60)
    texts = [
        *(None, None, "", "", " \t\n\x0b\x0c\r ", "one", "ONE", "É", "é", "\n\none\n"),
        "nul\x00 nul no\xa0break wide　space next\x85line \U0001f600 it's <|endoftext|>",
        shared_text.replace(" ", " \r\n\t"),
        "echo " * 300,
        "x" * 20_000,
        "x" * 19_999 + "y",
        generate_text("long", 170_000),
    ]
    return [
        *enumerate(texts, first_id),
        *[(-5, shared_text)] * 3,
        *[(2**62, "a lesser text"), (2**62, None), (2**62, "the greater text")],
        (None, shared_text),
    ]


def index_by_id(rows: Iterable[Row]) -> dict[int, str | None]:
    """Map non-null ids to texts in id order, keeping the greatest text for duplicate ids."""
    rows_with_id = (row for row in rows if row[0] is not None)
    return dict(
        sorted(rows_with_id, key=lambda row: (row[0], row[1] is not None, row[1]))
    )


def make_corpus_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame from the rows and add ``CONFLICTING_COLUMNS``."""
    df = create_dataframe(spark, list(rows), "doc_id bigint, text string").repartition(
        3
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
