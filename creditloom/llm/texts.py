"""Vectorised text batches: one UTF-8 buffer per batch, with words and lines as byte spans."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

SPACE, NEWLINE = ord(" "), ord("\n")

# Each worker caches results for this many short words, using at most about 120 MB.
_MAX_CACHED_WORDS = 680_000
_MAX_CACHED_WORD_BYTES = 40


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | Sequence[str]) -> "Texts":
        """Build a batch from non-null strings, without copying an Arrow array's data buffer."""
        array = (
            strings if isinstance(strings, pa.Array) else pa.array(strings, pa.string())
        )
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> pa.Array:
        return self.binaries().view(pa.large_string())

    @cached_property
    def blank(self) -> np.ndarray:
        """Mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == SPACE) | (self.data - np.uint8(9) <= 4)

    @cached_property
    def begins_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    @cached_property
    def words(self) -> "Spans":
        return self.runs(~self.blank)

    def runs(self, mask: np.ndarray, breaks: np.ndarray | None = None) -> "Spans":
        """Return maximal runs of bytes set in ``mask``, split at text boundaries and ``breaks``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        if breaks is not None:
            continues_run[breaks] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes set in ``mask`` for each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return self.translated(
            bytes(byte in characters for byte in range(256))
        ).data.view(bool)

    def without(self, mask: np.ndarray) -> "Texts":
        """Return the texts with the bytes set in ``mask`` removed."""
        return Texts(
            self.data[~mask], self.offsets - counts_to_offsets(self.count(mask))
        )

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a buffer. The spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each span."""
        return counts_to_group_ids(self.per_text)

    def binaries(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return Texts(self.data, offsets).binaries().take(np.arange(0, 2 * len(self), 2))

    @cached_property
    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encoded span contents, as ``(indices, dictionary)``."""
        return coded(self.binaries())


def coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values and return ``(indices, dictionary)``."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into one group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def iter_chunk_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget`` or contain a single item."""
    offsets, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def xxh64(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    contents = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, contents, repeat(seed)), np.uint64, len(values)
    )


def compute_cached(
    purpose: str, words: pa.Array, compute: Callable[[list[str]], Sequence]
) -> list:
    """Apply ``compute`` to distinct binary words, reusing results cached on this worker.

    ``purpose`` is the cache namespace and must uniquely identify the function. A full cache evicts
    its newer half, since frequent words tend to be seen early.
    """
    cache = _get_word_cache(purpose)
    keys = words.to_numpy(zero_copy_only=False).tolist()
    values = list(map(cache.get, keys))
    misses = [index for index, value in enumerate(values) if value is None]
    if len(cache) + len(misses) > _MAX_CACHED_WORDS:
        while len(cache) > _MAX_CACHED_WORDS // 2:
            cache.popitem()
    if misses:
        for index, value in zip(
            misses, compute([keys[index].decode() for index in misses])
        ):
            values[index] = value
            if len(keys[index]) <= _MAX_CACHED_WORD_BYTES:
                cache[keys[index]] = value
    return values


@lru_cache(maxsize=1)
def _get_word_cache(purpose: str) -> dict:
    return {}
