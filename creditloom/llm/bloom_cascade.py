"""Exact set membership over a known universe, using a Bloom filter cascade.

The first level stores the member keys. The second stores the first level's false positives from the
universe, the third stores the members that match the second, and so on until a level has no false
positives (Larisch et al., 2017). The first level that rejects a key determines its membership.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.rows import materialise_to_parquet
from creditloom.llm.tasks import map_arrow_partitions, make_arrow_udf
from creditloom.llm.texts import counts_to_offsets, xxh64

# A level with k probes has a false positive rate of 2 ** -k and uses 1.44 k bits per key.
_LATER_LEVEL_PROBES = 6
_MAX_PROBES = 40


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_probes: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        hashes = xxh64(keys, self.seed)
        indices = np.arange(len(keys))
        for probe in range(self.n_probes):
            word_indices, bit_masks = _compute_probe_positions(
                hashes[indices], probe, len(self.words)
            )
            indices = indices[self.words[word_indices] & bit_masks != 0]
        return indices


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact only for the members and universe it was built from."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        is_member = np.zeros(len(keys), bool)
        indices = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            indices = indices[level.passes(keys.take(indices))]
            is_member[indices] = depth % 2 == 0
        return is_member

    def members(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a UDF that filters an array of keys to the members of the set."""
        broadcast_cascade = spark.sparkContext.broadcast(self)

        def filter_members(arrays: pa.Array) -> pa.Array:
            keys = arrays.flatten()
            is_member = broadcast_cascade.value.contains(keys)
            offsets = counts_to_offsets(is_member)[
                counts_to_offsets(arrays.value_lengths().to_numpy())
            ]
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), keys.filter(is_member)
            )

        return make_arrow_udf(spark, filter_members, "array<string>")


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade for the strings in ``members.key`` over the arrays in ``universe.keys``.

    Keys may be duplicated but not null. The first level is sized to produce fewer false positives
    than there are members. The cascade therefore uses at most about 10 bytes per member regardless
    of the universe size, and only the keys that match the first level are shuffled.
    """
    included_keys = materialise_to_parquet(
        members.select("key").distinct(), "listed-keys"
    )
    n_members = included_keys.count()
    if n_members == 0:
        return BloomCascade(())
    universe_keys = universe.select(F.explode("keys").alias("key"))
    n_keys = universe_keys.select(F.approx_count_distinct("key")).first()[0]
    n_probes = min(math.ceil(math.log2(max(n_keys / n_members, 1))) + 1, _MAX_PROBES)

    levels = [_build_level(included_keys, n_members, 0, n_probes)]
    false_positives = materialise_to_parquet(
        _apply_bloom_filter(levels[0], universe).subtract(included_keys),
        "false-positives",
    )
    while n_false_positives := false_positives.count():
        levels.append(
            _build_level(
                false_positives, n_false_positives, len(levels), _LATER_LEVEL_PROBES
            )
        )
        excluded_keys = included_keys.selectExpr("array(key) AS keys")
        included_keys = false_positives
        false_positives = materialise_to_parquet(
            _apply_bloom_filter(levels[-1], excluded_keys), "false-positives"
        )
    return BloomCascade(tuple(levels))


def _apply_bloom_filter(level: BloomFilter, df: DataFrame) -> DataFrame:
    matched_keys = BloomCascade((level,)).members(df.sparkSession)(F.col("keys"))
    return df.select(F.explode_outer(matched_keys).alias("key")).dropna()


def _build_level(keys: DataFrame, n_keys: int, seed: int, n_probes: int) -> BloomFilter:
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)

    def generate_probe_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = xxh64(batch["key"], seed)
            for probe in range(n_probes):
                yield pa.record_batch(
                    list(_compute_probe_positions(hashes, probe, n_words)),
                    ["word", "bit"],
                )

    positions_df = map_arrow_partitions(
        keys, generate_probe_positions, "word bigint, bit bigint"
    )
    nonzero_words = (
        positions_df.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(seed, n_probes, words)


def _compute_probe_positions(
    hashes: np.ndarray, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word index and bit mask for each hash, using the SplitMix64 mixer constants."""
    mixed = hashes + np.uint64(probe * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    bit_indices = ((mixed ^ (mixed >> 31)) % np.uint64(64 * n_words)).astype(np.int64)
    return bit_indices >> 6, np.int64(1) << (bit_indices & 63)
