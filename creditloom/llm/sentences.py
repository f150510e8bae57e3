"""Sentence splitting, with text normalisation that reverses simple word obfuscation."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.texts import (
    NEWLINE,
    SPACE,
    Spans,
    Texts,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
)

# Longer words and sentences are split, which bounds sentence size without dropping any text.
MAX_WORD_BYTES = 32
MAX_SENTENCE_WORDS = 24

_SENTENCE_TERMINATORS = b".!?"
_SEPARATORS_TO_SPACES = bytes.maketrans(b",;", b"  ")


@dataclass(frozen=True)
class Sentences:
    """A batch of sentences, where sentence ``i`` contains the words ``edges[i]:edges[i + 1]``."""

    words: Spans
    edges: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Sentences":
        """Split on newlines and sentence terminators, lowercasing and stripping punctuation."""
        normalised = _join_spaced_letters(_strip_punctuation(texts))
        words = _split_bounded_words(normalised)
        line_ends = np.searchsorted(
            words.starts, np.flatnonzero(normalised.data == NEWLINE)
        )
        line_offsets = np.unique(np.append(line_ends, 0))
        n_sentences = -(-np.diff(line_offsets) // MAX_SENTENCE_WORDS)
        sentence_starts = (
            np.repeat(line_offsets[:-1], n_sentences)
            + concat_ranges(0, n_sentences) * MAX_SENTENCE_WORDS
        )
        return cls(words, np.append(sentence_starts, len(words)))

    def __len__(self) -> int:
        return len(self.edges) - 1

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each sentence belongs to."""
        return self.words.owners[self.edges[:-1]]

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of the distinct words in each sentence."""
        sentence_ids = counts_to_group_ids(np.diff(self.edges))
        _, first_indices = np.unique(
            sentence_ids << 32 | self.words.coded[0], return_index=True
        )
        first_indices.sort()
        return np.bincount(
            sentence_ids[first_indices], word_values[first_indices], len(self)
        )

    def peaks(self, sentence_ids: np.ndarray, word_values: np.ndarray) -> np.ndarray:
        """Return the index of the highest-valued word in each of the given sentences."""
        spans = zip(self.edges[sentence_ids], self.edges[sentence_ids + 1])
        return np.array(
            [start + word_values[start:end].argmax() for start, end in spans], np.int64
        )

    def spelled(self, sentence_ids: np.ndarray) -> pa.Array:
        """Return the words of the given sentences as lists of strings."""
        codes, vocabulary = self.words.coded
        word_lists = pa.ListArray.from_arrays(
            self.edges.astype(np.int32), vocabulary.take(codes)
        )
        return word_lists.take(sentence_ids).cast(pa.list_(pa.string()))


def top_n_per_text(
    text_ids: np.ndarray, values: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and zero-based ranks of each text's top ``n`` values."""
    order = np.lexsort((-values, text_ids))
    ranks = concat_ranges(0, np.diff(find_run_starts(text_ids), append=len(text_ids)))
    return order[ranks < n], ranks[ranks < n]


def _strip_punctuation(texts: Texts) -> Texts:
    newline, empty = (pa.scalar(text, pa.large_string()) for text in ("\n", ""))
    lines = pc.binary_join_element_wise(pc.utf8_lower(texts.strings()), newline, empty)
    lowercased = Texts.of(lines).translated(_SEPARATORS_TO_SPACES)
    data = lowercased.data.copy()
    data[:-1][
        lowercased.among(_SENTENCE_TERMINATORS)[:-1] & lowercased.blank[1:]
    ] = NEWLINE
    segmented = Texts(data, lowercased.offsets)
    return segmented.without(segmented.among(string.punctuation.encode()))


def _join_spaced_letters(texts: Texts) -> Texts:
    """Merge three or more consecutive single-byte words, so that "b a d" becomes "bad"."""
    is_blank = np.pad(texts.blank, 2, constant_values=True)
    is_one_byte_word = is_blank[:-2] & ~is_blank[1:-1] & is_blank[2:]
    is_letter_gap = np.pad(
        (texts.data == SPACE) & is_one_byte_word[:-2] & is_one_byte_word[2:], 2
    )
    return texts.without(is_letter_gap[2:-2] & (is_letter_gap[:-4] | is_letter_gap[4:]))


def _split_bounded_words(texts: Texts) -> Spans:
    words = texts.words
    n_splits = (words.ends - words.starts - 1) // MAX_WORD_BYTES
    if not n_splits.any():
        return words
    split_offsets = (
        np.repeat(words.starts, n_splits) + concat_ranges(1, n_splits) * MAX_WORD_BYTES
    )
    while not texts.begins_character[split_offsets].all():
        split_offsets -= ~texts.begins_character[split_offsets]
    return texts.runs(~texts.blank, split_offsets)
