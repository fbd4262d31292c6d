"""Test tokenization, the genetic bin-packing algorithm and the text-to-sequence round trip."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import arrays
from reeltally.llm.bin_evolution import Island
from reeltally.llm.corpus import tokenizer_file
from reeltally.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from reeltally.llm.queries import PACKING_TOKENIZER
from reeltally.llm.tokenizing import Encoder, tokenize_into_pieces
from tests.llm.corpora import (
    index_by_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_dataframe, collect_row_counts

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "the",
    "é",
    "à",
    "'s",
    "'",
    "7",
    "!",
]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert arrays.to_lists(*encoder.encode(pa.array(texts))).to_pylist() == expected


def test_full_encoder_cache_evicts_rare_words_without_changing_token_ids(
    tokenizer, monkeypatch
):
    monkeypatch.setattr("reeltally.llm.tokenizing._REMEMBERED_TOKENS", 500)
    encoder = Encoder(tokenizer.to_str())
    for batch_no in range(30):
        text = "".join(f" everywhere rare{batch_no}x{i}" for i in range(40))
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.known[0].as_py() == b" everywhere" and encoder.reused[0] == (
            batch_no > 0
        )
        assert len(encoder.ids) <= 500 + len(ids)


def make_triplet_lengths(n_bins):
    """Generate lengths that form triplets summing to 1,000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 260, n_bins)
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


def make_pieces_df(spark, lengths):
    rows = [
        (doc_id, 0, length, "clash", "clash") for doc_id, length in enumerate(lengths)
    ]
    return create_dataframe(
        spark, rows, "doc_id long, piece int, length long, cell string, offset string"
    )


def test_crossover_packs_each_item_once_within_capacity():
    island = Island(make_triplet_lengths(30), 1000, np.random.default_rng(0))
    receiver, *donors = island.founders(4)
    for donor in donors * 30:
        receiver = island.crossover(receiver, donor)
        loads = island.loads(receiver)
        assert loads.sum() == 30_000 and 0 < loads.min() <= loads.max() <= 1000


def test_genetic_algorithm_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(40)
    config = EvolutionConfig(children=150)
    (greedy_assignment,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    pieces_df = make_pieces_df(spark, lengths.tolist())
    packed_df = pack_pieces(pieces_df, 1000, config)
    assert len(collect_row_counts(packed_df, "sequence_id")) < len(
        set(greedy_assignment)
    )
    assert collect_row_counts(
        pack_pieces(pieces_df.repartition(5), 1000, config)
    ) == collect_row_counts(packed_df)


def test_packing_round_trips_all_documents_with_high_fill_rate(large, tokenizer):
    rows = [
        *((n, generate_text(n, n * n % 97)) for n in range(600)),
        *make_edge_case_rows(),
    ]
    pieces_df = tokenize_into_pieces(
        make_corpus_df(large, rows), tokenizer_file(PACKING_TOKENIZER), 256, 0
    )
    packed_df = pack_pieces(pieces_df, 256, EvolutionConfig(cell_pieces=1000))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.drop("ids").orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 256
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in index_by_id(rows).items()
    }
    lengths = list(map(len, sequences.values()))
    assert sum(lengths) == sum(map(len, restored.values())) > 0.99 * 256 * len(lengths)
    assert max(lengths) == 256


def test_packs_duplicate_pieces_and_handles_empty_input(spark, no_documents):
    pieces_df = make_pieces_df(spark, [5])
    assert collect_row_counts(
        pack_pieces(pieces_df.union(pieces_df), 10), "offset"
    ) == {(0,): 1, (5,): 1}
    empty_df = tokenize_into_pieces(
        no_documents, tokenizer_file(PACKING_TOKENIZER), 10, 0
    )
    assert pack_pieces(empty_df, 10).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(make_pieces_df(spark, [length]), 10)
