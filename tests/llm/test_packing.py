"""Tests that sequence packing keeps all tokens, follows the sum-of-squares rule and pads little."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm import packing
from creditloom.llm.packing import OpenWindows, Piece, pack_sequences, pack_stream
from creditloom.llm.queries import build_packed_pieces
from creditloom.llm.texts import Texts
from creditloom.llm.tokenising import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import collect_records

# Whitespace variants and fragments that the tokenizer's split pattern treats specially.
EDGE_CASE_FRAGMENTS = (
    *" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u200b",
    *(
        " ",
        " ",
        "a",
        "Z",
        "é",
        "à",
        "1",
        ".",
        ",",
        "?",
        "'",
        "s",
        "ll",
        "🚚",
        "<|endoftext|>",
    ),
    *"í×ωЖ#(",
)


def read_tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_buffer(read_tokenizer_file(packing.TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer_file(packing.TOKENIZER))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def make_piece(length: int) -> Piece:
    return Piece(None, length, 0, bytes(4 * length))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode(Texts.of(texts)) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    texts = list(EDGE_CASE_TEXTS[1:])
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    assert Encoder(tokenizer_json).encode(Texts.of(texts)) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_piece_placement_minimises_sum_of_squares():
    rng, windows, levels = Random(1), OpenWindows(20), []

    def count_levels_after(level: int, length: int) -> Counter:
        counts = Counter(levels) - Counter([level]) + Counter([level + length])
        return Counter(
            {fill_level: n for fill_level, n in counts.items() if fill_level < 20}
        )

    for length in rng.choices(range(1, 21), k=1500):
        candidates = [level for level in {0, *levels} if level + length <= 20]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in count_levels_after(level, length).values()),
                -level,
            ),
        )
        assert windows.best_level(length) == best_level
        assert bool(windows.place(make_piece(length))) == (best_level + length == 20)
        levels = list(count_levels_after(best_level, length).elements())


def test_max_gap_controls_document_splitting(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_WINDOWS", 50)
    assert len(list(pack_stream([make_piece(60)] * 500, 100, max_gap=100))) == 500
    assert len(list(pack_stream([make_piece(60)] * 500, 100, max_gap=0))) == 300


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark, tokenizer):
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, " a" * 1023, " a" * 1024, prose(rng, 60_000)]
    texts += [prose(rng, rng.randint(1, 400)) for _ in range(400)]
    pieces = collect_records(
        build_packed_pieces(
            with_conflicting_columns(documents(spark, texts), "ids start pieces")
        )
    )

    reconstructed = defaultdict(bytes)
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row["start"]):
        assert 4 * row["start"] == len(reconstructed[row["doc_id"]])
        assert 4 * row["length"] == len(row["ids"]) > 0
        assert row["ids_crc32"] == zlib.crc32(row["ids"])
        reconstructed[row["doc_id"]] += row["ids"]
    assert reconstructed == {
        n: encode_token_ids(tokenizer, text) + bytes(4) for n, text in enumerate(texts)
    }
    for row in sorted(pieces, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        assert 4 * row["doc_tokens"] == len(reconstructed[row["doc_id"]])
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize(("n_rows", "n_ids"), [(3, 16), (4, 4), (5, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, n_rows, n_ids):
    rows = [(None, None), (7, ""), (7, ""), (7, ""), (None, "")][:n_rows]
    (sequence,) = pack_sequences(
        make_docs_df(spark, rows).coalesce(1), 16, end_id=9
    ).collect()
    assert (sequence.n_tokens, len(sequence.pieces)) == (n_rows, n_rows)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [9] * n_ids


def test_empty_input_produces_no_sequences(spark):
    assert pack_sequences(documents(spark, [])).collect() == []
