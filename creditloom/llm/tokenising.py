"""Text tokenisation with a per-word cache of token ids.

A byte-level BPE tokenizer pre-tokenises its input with a fixed regex and never merges across the
splits. Splitting a text where that regex is guaranteed to split therefore leaves its token ids
unchanged, so each distinct piece only needs to be encoded once.
"""

import codecs
import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from creditloom.llm.texts import SPACE, Texts, coded, compute_cached

ID_TYPE = np.dtype("<u4")

_PUNCTUATION = b".,;:!?#$%&*()"
# Covers the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωЀ-ҁ]+")

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: bytes):
        self._name = f"tokens {xxhash.xxh64_hexdigest(definition)}"
        self._by_pieces = _uses_default_pretokenizer(json.loads(definition))
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Texts) -> list[bytes]:
        """Return each text's token ids, packed as little-endian uint32 values."""
        if not self._by_pieces:
            return [self._encode_whole(text) for text in texts.strings().to_pylist()]
        split_points = _find_safe_split_points(texts)
        codes, pieces = coded(Texts(texts.data, split_points).binaries())
        piece_ids = pa.array(
            compute_cached(self._name, pieces, self._encode_pieces), pa.large_binary()
        )
        ids = Texts.of(piece_ids.take(codes))
        ids_by_text = Texts(
            ids.data, ids.offsets[np.searchsorted(split_points, texts.offsets)]
        )
        return ids_by_text.binaries().to_pylist()

    def _encode_whole(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode each piece. Plain words need no pre-tokenisation, so they go straight to BPE."""
        tokenize = self._tokenizer.model.tokenize

        def encode_piece(piece: str) -> bytes:
            if not _PLAIN_WORD.fullmatch(piece):
                return self._encode_whole(piece)
            tokens = tokenize(
                codecs.charmap_decode(piece.encode(), "strict", _BYTE_ALPHABET)[0]
            )
            return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

        return list(map(encode_piece, pieces))


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker."""
    return Encoder(definition)


def _uses_default_pretokenizer(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(map(_needs_whole_text, definition.get("added_tokens", ())))
    )


def _needs_whole_text(added_token: dict) -> bool:
    return (
        any(added_token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        or bool(_PLAIN_WORD.fullmatch(added_token["content"]))
        or len(_find_safe_split_points(Texts.of([added_token["content"]]))) > 2
    )


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return offsets of text boundaries, whitespace run starts and punctuation after a letter."""
    data = texts.data
    after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        texts.blank[1:] & (data[:-1] > SPACE)
        | texts.among(_PUNCTUATION)[1:] & after_letter
    )
    after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    is_split[after_multibyte[_UNICODE_SPACE_BYTE_MASK[data[after_multibyte - 2]]]] = (
        False
    )
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)
