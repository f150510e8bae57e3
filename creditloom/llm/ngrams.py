"""Linear text classifiers on hashed n-grams, fitted on a sample and applied in Arrow batches."""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.linear import Learner, LinearModel, fit_calibrated, sigmoid
from creditloom.llm.model_files import read_model, write_model
from creditloom.llm.tasks import per_text
from creditloom.llm.texts import Texts, counts_to_offsets, find_run_starts, xxh64
from creditloom.llm.training import Sample

# Each n-gram family is hashed into a separate space of 2 ** 18 features.
FAMILY_BITS = 18

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTER_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint32)


class Symbols(NamedTuple):
    """A batch of texts encoded as 32-bit symbol sequences, with the length of each sequence."""

    values: np.ndarray
    per_text: np.ndarray


def words(texts: Texts) -> Symbols:
    codes, vocabulary = texts.words.coded
    return Symbols(xxh64(vocabulary).astype(np.uint32)[codes], texts.words.per_text)


def word_shapes(texts: Texts) -> Symbols:
    """Encode each word as the character classes of its first, middle and last bytes.

    A flag also marks whether it repeats the previous word. Shapes let a model generalise patterns
    such as all caps, junk characters and repetition to unseen words.
    """
    spans, (codes, _) = texts.words, texts.words.coded
    shapes = np.zeros(len(spans), np.uint32)
    shapes[1:] = (codes[1:] == codes[:-1]) & (spans.owners[1:] == spans.owners[:-1])
    for positions in (
        spans.starts,
        (spans.starts + spans.ends - 1) // 2,
        spans.ends - 1,
    ):
        shapes = shapes << 8 | _CHARACTER_CLASSES[texts.data[positions]]
    return Symbols(shapes, spans.per_text)


def characters(texts: Texts) -> Symbols:
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return Symbols(
        code_points, np.diff(texts.offsets) - texts.count(~texts.begins_character)
    )


_SYMBOL_EXTRACTORS = {
    extractor.__name__: extractor for extractor in (words, word_shapes, characters)
}


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-gram features. Each family pairs a symbol extractor with a range of n-gram lengths.

    A feature is a binary n-gram indicator, or the square root of the count if ``counted`` is set.
    Each family is L2-normalised per text so that neither long texts nor large families dominate.
    """

    families: tuple[tuple[Callable[[Texts], Symbols], range], ...]
    counted: bool

    @property
    def width(self) -> int:
        return len(self.families) << FAMILY_BITS

    def margins(self, texts: Texts, model: LinearModel) -> np.ndarray:
        margins = np.full(len(texts), model.bias)
        for text_indices, feature_indices, values in self._features(texts):
            margins += np.bincount(
                text_indices, model.weights[feature_indices] * values, len(texts)
            )
        return margins

    def sparse_rows(self, texts: Texts) -> pa.Array:
        text_indices, feature_indices, values = map(
            np.concatenate, zip(*self._features(texts))
        )
        order = np.argsort(text_indices, kind="stable")
        offsets = counts_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        ).astype(np.int32)
        columns = feature_indices[order].astype(np.int32), values[order].astype(
            np.float32
        )
        list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        return pa.StructArray.from_arrays(list_arrays, ["places", "values"])

    def _features(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for family_index, (extractor, lengths) in enumerate(self.families):
            keys = np.sort(
                np.concatenate(list(_iter_ngram_keys(extractor(texts), lengths)))
            )
            run_starts = find_run_starts(keys)
            counts = (
                np.diff(run_starts, append=len(keys))
                if self.counted
                else np.ones(len(run_starts))
            )
            unique_keys = keys[run_starts].astype(np.int64)
            text_indices = unique_keys >> FAMILY_BITS
            hashes = unique_keys & (1 << FAMILY_BITS) - 1
            values = np.sqrt(counts / np.bincount(text_indices, counts)[text_indices])
            yield text_indices, (family_index << FAMILY_BITS) + hashes, values


def _iter_ngram_keys(symbols: Symbols, lengths: range) -> Iterator[np.ndarray]:
    """Yield n-gram keys for each length: text index in the high bits, hash in the low bits."""
    dtype = np.min_scalar_type(max(len(symbols.per_text), 1) << FAMILY_BITS)
    text_prefixes = (
        np.arange(len(symbols.per_text), dtype=dtype) << FAMILY_BITS
    ).repeat(symbols.per_text)
    hashes = np.zeros(len(text_prefixes) + 1, np.uint32)
    for length in range(1, lengths.stop):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ symbols.values[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in lengths:
            start_prefixes = text_prefixes[: len(hashes)]
            yield (start_prefixes | hashes >> (32 - FAMILY_BITS))[
                start_prefixes == text_prefixes[length - 1 :]
            ]


@dataclass(frozen=True)
class NgramClassifier:
    """A fitted classifier, a few megabytes in size, whose margins are the log-odds of label 1."""

    features: NgramFeatures
    model: LinearModel

    @classmethod
    def fit(
        cls, sample: Sample, features: NgramFeatures, learner: Learner
    ) -> "NgramClassifier":
        """Featurise the sample in Spark and fit a model. With no labels, it always predicts 1."""
        if (label := sample.only_label(if_none=1)) is not None:
            constant_model = LinearModel(
                np.zeros(features.width, np.float32), (label - 0.5) * math.inf
            )
            return cls(features, constant_model)
        return_type = "places array<int>, values array<float>"
        features_column = per_text(
            sample.texts, "text", features.sparse_rows, return_type
        )
        table = (
            sample.texts.select("draw", "label", features_column.alias("row"))
            .toArrow()
            .flatten()
        )
        examples = [
            example
            for batch in table.to_batches()
            for example in zip(
                _split_list_array(batch["row.places"]),
                _split_list_array(batch["row.values"]),
            )
        ]
        order = np.argsort(table["draw"].to_numpy())
        examples, labels = [examples[i] for i in order], table["label"].to_numpy()[
            order
        ]
        return cls(
            features, fit_calibrated(learner, examples, labels, sample.positive_share)
        )

    def probabilities(self, texts: Texts) -> pa.Array:
        return pa.array(sigmoid(self.features.margins(texts, self.model)))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability of label 1, based only on the full text.

        Null or empty texts are scored from the bias alone, and identical texts get identical
        scores. Empty input gives empty output. An existing ``score`` column is replaced.
        """
        return docs.withColumn(
            "score", per_text(docs, text, self.probabilities, "double")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier and its n-gram configuration to a new file."""
        families = [
            (extractor.__name__, n.start, n.stop, n.step)
            for extractor, n in self.features.families
        ]
        metadata = {
            "families": families,
            "counted": self.features.counted,
            "bias": self.model.bias,
        }
        write_model(spark, path, "n-grams", metadata, self.model.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramClassifier":
        """Load a saved classifier, which reproduces the original scores exactly."""
        metadata, weights = read_model(spark, path, "n-grams")
        families = tuple(
            (_SYMBOL_EXTRACTORS[name], range(*range_args))
            for name, *range_args in metadata["families"]
        )
        return cls(
            NgramFeatures(families, metadata["counted"]),
            LinearModel(weights, metadata["bias"]),
        )


def _split_list_array(list_array: pa.Array) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
