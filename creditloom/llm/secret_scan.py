"""Detect and redact credentials using regex patterns and token efficiency.

A byte-pair vocabulary encodes human-written text at several characters per token, but random
strings at close to one character per token. Long runs of key-like characters with few characters
per token are therefore flagged, unless they look like a digest or an identifier.
"""

import base64
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.rows import column
from creditloom.llm.tasks import broadcast_vocabulary, per_text
from creditloom.llm.texts import Texts

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
PLACEHOLDER = "[REDACTED]"

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERN_KINDS, RANDOM_KIND)

_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
_MIN_ASSIGNED_LENGTH = 8

# Formats that tokenise inefficiently but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96}
         | [0-9a-f]{128} )                                       # MD5 and the SHA family
    | (?i: (?:md5|sha-?\d+) [-=] .+ )                            # a digest that names its kind
    | (?i: (?:[a-z_/-]+[=/_-])? [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )   # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                # ULID
    | [0-9TZ+/_=-]+                                              # number, date or ruled line
    | [/_-]*+ (?: (?: [A-Z]?[a-z]++ (?:[A-Z][a-z]{2,}+)*+ \d{0,4}+ | [A-Z]++ \d{0,4}+ | \d++ )
                  (?: [/_=+-]++ | $ ) )++                        # word, name in code, or path
    """,
    re.VERBOSE,
)
# Labels that immediately precede a digest or inline data.
_ALLOWLIST_LABEL_PATTERN = re.compile(
    r"""(?i)(\b(md5|sha-?\d+|checksum|digest|commit|etag|uuid)(sum)?["' :=]+|;base64,)\Z"""
)
_LABEL_LOOKBEHIND_CHARS = 24

# The pre-tokenisation regex that the rank files expect before BPE merging.
_PRETOKENISE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is slow on long inputs, so long candidates are tokenised in windows.
_WINDOW_CHARS = 512

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class RandomnessSettings:
    """Inclusive length and characters-per-token thresholds for flagging a candidate as random.

    ``vocabulary_path`` is a tiktoken rank file and defaults to the one in ``TOKENIZER_DIR``.
    """

    min_length: int = 16
    max_characters_per_token: float = 1.9
    vocabulary_path: str | None = None


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    settings: RandomnessSettings = RandomnessSettings(),
) -> DataFrame:
    """Scan the full text and add a ``secrets`` column with the detected spans.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. The kinds are
    ``assign`` (a credential name with a value of 8 or more characters), ``access`` (an access key
    id), ``hex`` (32 or more hex digits) and ``random`` (detected only by token efficiency). Spans
    may overlap, and are sorted by start and then by kind in the order above.

    Null or empty text has no spans. Duplicate rows are all scanned, empty input gives empty output,
    and an existing ``secrets`` column is replaced.
    """

    def build_span_array(
        strings: pa.Array, spans_by_row: dict[int, list[Span]]
    ) -> pa.Array:
        return pa.array(
            [spans_by_row.get(row, ()) for row in range(len(strings))],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        "secrets",
        _build_scan_column(
            docs, text_column, settings, build_span_array, _SPANS_SCHEMA
        ),
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    settings: RandomnessSettings = RandomnessSettings(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects with a placeholder, merging overlaps.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def build_redacted_array(
        strings: pa.Array, spans_by_row: dict[int, list[Span]]
    ) -> pa.Array:
        redacted_by_row = {
            row: _redact(strings[row].as_py(), spans, placeholder)
            for row, spans in spans_by_row.items()
        }
        return pa.array(map(redacted_by_row.get, range(len(strings))), pa.string())

    redacted = _build_scan_column(
        docs, text_column, settings, build_redacted_array, "string"
    )
    return docs.withColumn(text_column, F.coalesce(redacted, column(text_column)))


def _build_scan_column(
    docs: DataFrame,
    text_column: str,
    settings: RandomnessSettings,
    build_result: Callable[[pa.Array, dict[int, list[Span]]], pa.Array],
    return_type: str,
) -> Column:
    vocabulary = broadcast_vocabulary(
        docs.sparkSession, settings.vocabulary_path, DEFAULT_VOCABULARY_FILE
    )

    def scan_chunk(texts: Texts) -> pa.Array:
        return build_result(
            texts.strings(),
            _scan(texts.strings(), _load_encoding(vocabulary.value), settings),
        )

    return per_text(docs, text_column, scan_chunk, return_type)


def _scan(
    strings: pa.Array, encoding: tiktoken.Encoding, settings: RandomnessSettings
) -> dict[int, list[Span]]:
    """Return sorted secret spans by row index, omitting rows that have none."""
    spans_by_row = defaultdict(list)
    for kind, pattern in _PATTERNS.items():
        for row, matches in _iter_matches(strings, pattern):
            for match in matches:
                if kind != "assign" or len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                    spans_by_row[row].append((kind, *match.span()))
    for row, matches in _iter_matches(
        strings, f"[A-Za-z0-9+/_=-]{{{settings.min_length},}}"
    ):
        matched_mask = bytearray(strings[row].as_buffer().size)
        for _, start, end in spans_by_row.get(row, ()):
            matched_mask[start:end] = b"\1" * (end - start)
        for match in matches:
            if all(matched_mask[match.start() : match.end()]) or _is_allowlisted(match):
                continue
            if (
                _characters_per_token(match[0], encoding)
                <= settings.max_characters_per_token
            ):
                spans_by_row[row].append((RANDOM_KIND, *match.span()))
    return {
        row: sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        for row, spans in spans_by_row.items()
    }


def _iter_matches(
    strings: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row, matches), prefiltering in Arrow so Python only searches the few matching rows."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(strings, pattern)
    ).to_pylist():
        yield row, re.finditer(pattern, strings[row].as_py(), re.ASCII)


def _is_allowlisted(match: re.Match) -> bool:
    lookbehind = max(match.start() - _LABEL_LOOKBEHIND_CHARS, 0), match.start()
    return bool(
        _ALLOWLIST_PATTERN.fullmatch(match[0])
        or _ALLOWLIST_LABEL_PATTERN.search(match.string, *lookbehind)
    )


def _characters_per_token(candidate: str, encoding: tiktoken.Encoding) -> float:
    windows = (
        candidate[start : start + _WINDOW_CHARS]
        for start in range(0, len(candidate), _WINDOW_CHARS)
    )
    return len(candidate) / sum(
        len(encoding.encode_ordinary(window)) for window in windows
    )


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secrets",
        pat_str=_PRETOKENISE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
