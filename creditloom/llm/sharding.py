"""Range-partition rows by key into size-balanced shards, using sampled splitters.

Splitters are quantiles of a key sample weighted by record size. The ranges between them are
measured exactly, oversized ranges are resampled and split again, and consecutive ranges are
grouped into shards. The unit of work is a range rather than a shard, so no task has to sort a
whole shard.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.llm.rows import (
    with_unique_row_id,
    materialise_to_parquet,
    get_unused_column_name,
)
from creditloom.llm.tasks import make_arrow_udf
from creditloom.llm.texts import counts_to_offsets

MAX_RANGE_SIZE = 4 << 30
_SAMPLES_PER_SPLITTER = 8

# A record's sort position is its key, a zero byte, and a 16-digit hex tiebreaker for equal keys.
_TIEBREAKER_DIGITS = 16


@dataclass(frozen=True)
class _KeyRanges:
    """Key ranges, where range ``i`` spans splitter ``i - 1`` (inclusive) to ``i`` (exclusive)."""

    splitters: list[bytes]
    sizes: np.ndarray
    counts: np.ndarray

    def cut_into(self, n_partitions: int) -> np.ndarray:
        """Assign each range to one of ``n_partitions`` equal-sized partitions by its midpoint."""
        midpoints = np.cumsum(self.sizes) - self.sizes / 2
        partition_ids = midpoints * n_partitions // max(self.sizes.sum(), 1)
        return np.minimum(partition_ids, n_partitions - 1).astype(np.int32)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    id_column: str = "doc_id",
    tolerance: float = 0.02,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns; slots are consecutive in string key order.

    Shard sizes deviate from the mean by at most ``tolerance`` times the mean or the largest record
    size, whichever is greater. Rows with equal keys are adjacent, and are split only when their
    total size exceeds that margin or ``MAX_RANGE_SIZE``. Keys are sampled, so they should be short.

    A null key is treated as empty, and a size that is null or below 1 as 1. Ties are broken by a
    hash of the id. Rows with null or duplicate ids each get a slot. Small inputs may leave shards
    empty, empty input gives empty output, and existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("The number of shards and the tolerance must be positive.")
    spark = df.sparkSession
    df, row_id_col = with_unique_row_id(df, id_column)
    tiebreaker = F.lpad(F.hex(F.xxhash64(row_id_col)), _TIEBREAKER_DIGITS, "0")
    position = F.concat(
        F.coalesce(key.cast("string"), F.lit("")), F.lit("\0"), tiebreaker
    ).cast("binary")
    weight = F.greatest(size.cast("bigint"), F.lit(1))
    records = materialise_to_parquet(
        df.select(position.alias("position"), weight.alias("size")), "shard-keys"
    )
    ranges = _find_ranges(records, tolerance / n_shards)

    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    position_col, placement_col, task_col = (
        get_unused_column_name(df, name) for name in ("position", "place", "task")
    )
    partitioned_df = (
        df.withColumn(position_col, position)
        .withColumn(
            placement_col, _place(spark, ranges, n_shards, n_tasks, position_col)
        )
        .withColumn(task_col, F.col(placement_col)["task"])
        .repartitionById(n_tasks, task_col)
    )
    offset_in_range = (
        F.row_number().over(
            Window.partitionBy(task_col, f"{placement_col}.range").orderBy(position_col)
        )
        - 1
    )
    return partitioned_df.withColumns(
        {
            "shard": F.col(placement_col)["shard"],
            "slot": F.col(placement_col)["first_slot"] + offset_in_range,
        }
    ).drop(row_id_col, position_col, placement_col, task_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, partitioned by shard, with consecutive slots in each file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_ranges(records: DataFrame, max_fraction: float) -> _KeyRanges:
    """Split ranges until none exceeds ``max_fraction`` of the total size.

    A single-key range may exceed the limit if it is no larger than the largest record. Only range
    statistics and about eight sampled keys per range are collected to the driver.
    """
    range_stats = _collect_range_stats(records.withColumn("range", F.lit(0)))
    total_size, max_record_size = (
        (range_stats[0].size, range_stats[0].largest) if range_stats else (0, 0)
    )
    size_limit = min(max_fraction * total_size, MAX_RANGE_SIZE)

    def is_oversized(stats: Row) -> bool:
        is_single_key = _extract_key(stats.low) == _extract_key(stats.high)
        return stats.size > (
            max(size_limit, max_record_size) if is_single_key else size_limit
        )

    splitters: list[bytes] = []
    while oversized_ranges := list(filter(is_oversized, range_stats)):
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(
                    records, splitters, oversized_ranges, size_limit / 2
                ),
            }
        )
        range_stats = _collect_range_stats(_with_range(records, splitters))
    sizes, counts = np.zeros((2, len(splitters) + 1), np.int64)
    for stats in range_stats:
        sizes[stats.range], counts[stats.range] = stats.size, stats.n_records
    return _KeyRanges(splitters, sizes, counts)


def _collect_range_stats(records: DataFrame) -> list[Row]:
    return (
        records.groupBy("range")
        .agg(
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.count("*").alias("n_records"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        .collect()
    )


def _sample_splitters(
    records: DataFrame,
    splitters: list[bytes],
    oversized_ranges: list[Row],
    target_size: float,
) -> set[bytes]:
    """Sample new splitters that divide oversized ranges into subranges of about ``target_size``."""
    sample_interval = target_size / _SAMPLES_PER_SPLITTER
    uniform_draw = F.pmod(F.xxhash64("position", F.lit(len(splitters))), 2**40) / 2**40
    sampled_df = _with_range(
        records.filter(uniform_draw < F.col("size") / sample_interval), splitters
    )
    samples_by_range = defaultdict(list)
    for position, size, range_id in sorted(sampled_df.collect()):
        samples_by_range[range_id].append((bytes(position), max(size, sample_interval)))

    new_splitters = set()
    for stats in oversized_ranges:
        sample = samples_by_range[stats.range]
        cum_weights = np.cumsum([0, *(weight for _, weight in sample)])
        indices = (
            np.searchsorted(
                cum_weights, np.arange(target_size, cum_weights[-1], target_size)
            )
            - 1
        )
        # Always split off the last record to guarantee progress regardless of the sample.
        quantiles = [sample[i][0] for i in indices[indices < len(sample)]] + [
            bytes(stats.high)
        ]
        if _extract_key(stats.low) == _extract_key(stats.high):
            new_splitters.update(quantiles)
            continue
        for key, count in Counter(map(_extract_key, quantiles)).items():
            # A key that spans several quantiles gets its own range.
            new_splitters.update([key, key + b"~"] if count > 1 else [key])
    return new_splitters


def _extract_key(position: bytes) -> bytes:
    return bytes(position[:-_TIEBREAKER_DIGITS])


def _find_range_indices(splitters: np.ndarray, positions: pa.Array) -> np.ndarray:
    return np.searchsorted(splitters, positions.to_numpy(zero_copy_only=False), "right")


def _with_range(records: DataFrame, splitters: list[bytes]) -> DataFrame:
    boundaries = np.array(splitters, object)
    range_udf = make_arrow_udf(
        records.sparkSession,
        lambda positions: pa.array(_find_range_indices(boundaries, positions)),
        "bigint",
    )
    return records.withColumn("range", range_udf("position"))


def _place(
    spark: SparkSession,
    ranges: _KeyRanges,
    n_shards: int,
    n_tasks: int,
    position_col: str,
) -> Column:
    """Build a struct column of each position's range and its shard, task and first slot."""
    boundaries = np.array(ranges.splitters, object)
    shards = ranges.cut_into(n_shards)
    tasks = ranges.cut_into(n_tasks)
    row_offsets = counts_to_offsets(ranges.counts)
    first_slots = row_offsets[:-1] - row_offsets[np.searchsorted(shards, shards)]

    def look_up_placement(positions: pa.Array) -> pa.Array:
        range_ids = _find_range_indices(boundaries, positions)
        return pa.StructArray.from_arrays(
            [range_ids, shards[range_ids], tasks[range_ids], first_slots[range_ids]],
            ["range", "shard", "task", "first_slot"],
        )

    return make_arrow_udf(
        spark, look_up_placement, "range bigint, shard int, task int, first_slot bigint"
    )(position_col)
