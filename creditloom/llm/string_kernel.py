"""The gap-weighted subsequence kernel between words and landmarks (Lodhi et al., 2002).

Two words are similar if they share character subsequences, contiguous or not. Each occurrence is
weighted by ``decay`` to the power of the number of skipped characters, so a word with an inserted
character stays close to the original. Words are padded with spaces to mark their boundaries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from creditloom.llm.texts import (
    counts_to_offsets,
    counts_to_group_ids,
    iter_chunk_slices,
    concat_ranges,
    find_run_starts,
)

# Occurrences are bit-packed as (word id, subsequence hash, gap count), so one sort groups them.
_CODE_BITS, _GAP_BITS = 44, 4
_CHARACTERS_PER_BATCH = 1 << 13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine kernel on subsequences of ``length`` with up to ``max_gaps``, raised to ``degree``."""

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.8
    degree: int = 4

    def profiles(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word ids, hashes and L2-normalised weights of each word's unique subsequences."""
        text = "".join(f" {word} " for word in words)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        char_word_ids = counts_to_group_ids([len(word) + 2 for word in words]).astype(
            np.uint64
        )
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                char_word_ids[: -offsets[-1]] == char_word_ids[offsets[-1] :]
            )
            hash_code = code_points[starts] * _HASH_MULTIPLIER
            for offset in offsets:
                hash_code = (
                    hash_code ^ code_points[starts + offset]
                ) * _HASH_MULTIPLIER
            packed_keys = char_word_ids[starts] << _CODE_BITS | hash_code >> (
                64 - _CODE_BITS
            )
            occurrences.append(
                packed_keys << _GAP_BITS | (offsets[-1] + 1 - self.length)
            )
        occurrences = np.sort(np.concatenate(occurrences)).view(np.int64)
        group_starts = find_run_starts(occurrences >> _GAP_BITS)
        gap_weights = self.decay ** np.arange(self.max_gaps + 1)
        weights = np.add.reduceat(
            gap_weights[occurrences & (1 << _GAP_BITS) - 1], group_starts
        )
        word_ids, codes = np.divmod(
            occurrences[group_starts] >> _GAP_BITS, 1 << _CODE_BITS
        )
        return (
            word_ids,
            codes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Reference words for kernel comparisons, stored in an inverted index by subsequence."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self.kernel = list(words), kernel
        word_ids, codes, weights = kernel.profiles(self.words)
        order = np.argsort(codes, kind="stable")
        self._codes, self._n_holders = np.unique(codes, return_counts=True)
        self._first_holder = counts_to_offsets(self._n_holders)
        self._holders = word_ids[order]
        self._weights = weights[order]

    def __len__(self) -> int:
        return len(self.words)

    def similarities(self, words: Sequence[str]) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the kernel matrix between the words and the landmarks in batches of rows."""
        for batch_slice in iter_chunk_slices(
            np.fromiter(map(len, words), int) + 2, _CHARACTERS_PER_BATCH
        ):
            word_ids, codes, weights = self.kernel.profiles(words[batch_slice])
            code_indices = np.minimum(
                np.searchsorted(self._codes, codes), len(self._codes) - 1
            )
            n_postings = np.where(
                self._codes[code_indices] == codes, self._n_holders[code_indices], 0
            )
            posting_indices = concat_ranges(
                self._first_holder[code_indices], n_postings
            )
            cosines = np.bincount(
                np.repeat(word_ids * len(self), n_postings)
                + self._holders[posting_indices],
                np.repeat(weights, n_postings) * self._weights[posting_indices],
                (batch_slice.stop - batch_slice.start) * len(self),
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(1, self.kernel.degree):
                kernel_values *= cosines
            yield batch_slice, kernel_values.reshape(-1, len(self))

    def whitening(self) -> np.ndarray:
        """Return the Nystrom matrix, which projects similarities into the kernel feature space."""
        gram_matrix = np.vstack([rows for _, rows in self.similarities(self.words)])
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)
