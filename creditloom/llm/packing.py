"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

A histogram counts the partially filled windows (bins) at each fill level. Each document is assigned
to the level that minimises the sum of squared counts (Csirik et al., 2006). This keeps gaps of
every size available, so most windows end up exactly full. Each task tokenises and packs its own
partition as a single stream, with no shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.rows import column
from creditloom.llm.tasks import (
    broadcast_vocabulary,
    map_arrow_partitions,
    clean_text_column,
    iter_text_chunks,
)
from creditloom.llm.tokenising import ID_TYPE, Encoder, encoder_for

TOKENIZER = "byte_bpe_50k.json"
# To bound memory use, a task flushes all partially filled windows once it holds this many.
MAX_OPEN_WINDOWS = 8192

_ID_BYTES = ID_TYPE.itemsize
_PORTION_BYTES = 2 << 20
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class OpenWindows:
    """A stream's partially filled windows. ``counts[level]`` is how many hold ``level`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._by_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimises the sum of squares.

        Level 0 means a new window. Ties go to the fuller window.
        """
        max_level = self.capacity - length
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[length:]
        delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows are not counted.
        delta[0] -= 1
        delta[max_level] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return max_level - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add the piece to the best window, and return that window if it is now full."""
        if piece.length == self.capacity:
            return [piece]
        level, window = self.best_level(piece.length), []
        if level:
            window = self._by_level[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self._by_level[level].append(window)
        self.counts[level] += 1
        return None

    def close(self, max_gap: int) -> Iterator[list[Piece]]:
        """Flush all windows, filling gaps over ``max_gap`` with tokens from the emptiest ones."""
        windows = deque(
            w for level in sorted(self._by_level) for w in self._by_level[level]
        )
        self._by_level.clear()
        self.counts[:] = 0
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(piece.length for piece in window)
            while gap > max_gap and windows:
                piece = windows[0].pop()
                window.append(piece.part(0, gap))
                if piece.length > gap:
                    windows[0].append(piece.part(gap, piece.length))
                elif not windows[0]:
                    windows.popleft()
                gap -= window[-1].length
            yield window


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_gap: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, yielding each window as soon as it is complete."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := windows.place(document.part(start, start + capacity)):
                yield full_window
        if windows.counts.sum() >= MAX_OPEN_WINDOWS:
            yield from windows.close(max_gap)
    yield from windows.close(max_gap)


def pack_sequences(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    max_gap: int = 16,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document is terminated with ``end_id``. Documents longer than ``capacity`` fill whole
    sequences first. Others are split only when a stream is flushed, to fill gaps of more than
    ``max_gap`` tokens; ``max_gap=capacity`` disables this. ``ids`` holds little-endian uint32
    values, padded to ``capacity`` with ``end_id`` unless ``n_tokens`` is a power of two. Each piece
    has ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens`` and ``offset``
    (within the sequence). Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are all
    packed, other columns are ignored, and empty input gives no sequences.
    """
    if capacity < 1 or max_gap < 0:
        raise ValueError("The capacity must be positive, and the gap not negative.")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path, TOKENIZER)
    end = np.array([end_id], ID_TYPE).tobytes()
    # Sort deterministically so that a retried task produces identical sequences.
    input_df = docs.select(
        column(id_column).alias("doc_id"), clean_text_column(text).alias("text")
    )
    input_df = input_df.sortWithinPartitions(F.xxhash64("doc_id"), "text")
    id_type = input_df.schema["doc_id"].dataType.simpleString()
    arrow_id_type = input_df.select("doc_id").limit(0).toArrow().schema[0].type

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _iter_tokenised_documents(
            batches, encoder_for(vocabulary.value), end
        )
        first_id = TaskContext.get().partitionId() << 32
        numbered_windows = enumerate(
            pack_stream(documents, capacity, max_gap), first_id
        )
        for window_batch in batched(numbered_windows, _SEQUENCES_PER_BATCH):
            yield _build_sequence_batch(window_batch, capacity, end, arrow_id_type)

    piece_schema = f"doc_id: {id_type}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
    schema = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{piece_schema}>>"
    return map_arrow_partitions(input_df, pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""
    piece_ids_expr = (
        f"substring(ids, int({_ID_BYTES} * offset + 1), int({_ID_BYTES} * length))"
    )
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", F.expr(piece_ids_expr)
    )


def _iter_tokenised_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end: bytes
) -> Iterator[Piece]:
    for batch in batches:
        for chunk, texts in iter_text_chunks(batch["text"], _PORTION_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"][chunk].to_pylist(), encoder.encode(texts)
            ):
                yield Piece(doc_id, len(ids) // _ID_BYTES + 1, 0, ids + end)


def _build_sequence_batch(
    windows: Iterable[tuple[int, list[Piece]]],
    capacity: int,
    pad_token: bytes,
    id_type: pa.DataType,
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        *offsets, n_tokens = accumulate((piece.length for piece in window), initial=0)
        padding = pad_token * (0 if n_tokens.bit_count() == 1 else capacity - n_tokens)
        ids = b"".join([*(piece.ids for piece in window), padding])
        piece_metadata = [
            (p.doc_id, p.start, p.length, p.doc_tokens, offset)
            for p, offset in zip(window, offsets)
        ]
        rows.append((sequence_id, n_tokens, ids, piece_metadata))
    int_fields = dict.fromkeys(("start", "length", "doc_tokens", "offset"), pa.int64())
    fields = {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({"doc_id": id_type, **int_fields})),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))
