"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to ``max_distance - (m - 1)``. Any two fingerprints within ``max_distance`` are then within the
threshold on at least one partition (Qin et al., 2018). Every such allocation gives exact results,
so each fingerprint uses the one with the fewest expected candidates. Correlated bits are grouped
into the same partition, so that a threshold of -1 can skip it where they cause skewed buckets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.components import reduce_to_spanning_stars
from creditloom.llm.rows import salted_left_join, materialise_to_parquet
from creditloom.llm.tasks import map_arrow_partitions
from creditloom.llm.texts import (
    counts_to_group_ids,
    iter_chunk_slices,
    concat_ranges,
    find_run_starts,
)
from creditloom.operators.frames import aggregate_by

FINGERPRINT_BITS = 64
# Skewed buckets are split into tiles of about this many indexed rows and this many probes.
TILE_ROWS = 512
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16

_SLICE_BITS = 11
_CANDIDATE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into slices, with the frequency of each slice value."""

    slices: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.slices).tolist()

    def costs(self, bits: np.ndarray, n_indexed: int, max_distance: int) -> np.ndarray:
        """Estimate each fingerprint's cost per threshold from -1, assuming independent slices."""
        expected_counts = np.zeros((max_distance + 1, len(bits)))
        expected_counts[0] = n_indexed
        for bit_slice, frequencies in zip(self.slices, self.shares):
            values = _pack_selected_bits(bits, bit_slice)[:, None]
            previous_counts = expected_counts
            expected_counts = np.zeros_like(expected_counts)
            for d in range(min(max_distance, len(bit_slice)) + 1):
                probability = frequencies[
                    values ^ _build_flip_masks(range(len(bit_slice)), d)
                ].sum(axis=1)
                expected_counts[d:] += (
                    probability * previous_counts[: max_distance + 1 - d]
                )
        n_probes = np.array(
            [math.comb(len(self.bits), d) for d in range(max_distance + 1)], float
        )
        costs = np.cumsum(expected_counts + PROBE_COST * n_probes[:, None], axis=0)
        return np.vstack([np.zeros(len(bits)), costs])


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Each task verifies its candidates and reduces them to spanning stars. This preserves connected
    components while keeping a dense cluster's edge count linear in its size rather than quadratic.
    """
    n_indexed = fingerprints.count()
    partitions = plan_partitions(fingerprints, n_indexed, max_distance)
    entries = map_arrow_partitions(
        fingerprints.select("fingerprint"),
        partial(_iter_bucket_entries, partitions, n_indexed, max_distance),
        "bucket bigint, fingerprint bigint, probe boolean",
    )
    tiles = _assign_tiles(
        materialise_to_parquet(entries, "buckets"), tile_rows
    ).repartition("bucket", "tile")
    sorted_tiles = tiles.sortWithinPartitions("bucket", "tile", "probe")
    edges = map_arrow_partitions(
        sorted_tiles, partial(_verify, max_distance), "a bigint, b bigint"
    )
    return materialise_to_parquet(edges, "links")


def plan_partitions(
    fingerprints: DataFrame, n_indexed: int, max_distance: int
) -> list[BitPartition]:
    """Group correlated bits and compute slice value frequencies, both over all fingerprints."""
    total = max(n_indexed, 1)
    cooccurrence = (
        _aggregate_bit_counts(
            fingerprints, FINGERPRINT_BITS * FINGERPRINT_BITS, _count_bit_cooccurrences
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        / total
    )
    groups = group_bits(cooccurrence, _choose_partition_count(n_indexed, max_distance))
    sliced_groups = [
        np.array_split(group, math.ceil(len(group) / _SLICE_BITS)) for group in groups
    ]
    slices = [bit_slice for group in sliced_groups for bit_slice in group]
    n_bins = 1 << _SLICE_BITS

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_pack_selected_bits(bits, s), minlength=n_bins)
                for s in slices
            ]
        )

    counts = iter(
        _aggregate_bit_counts(
            fingerprints, len(slices) * n_bins, compute_histograms
        ).reshape(-1, n_bins)
    )
    return [
        BitPartition(group, [next(counts) / total for _ in group])
        for group in sliced_groups
    ]


def group_bits(cooccurrence: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Build equal-sized groups by greedily adding the bit most correlated with the current group.

    ``cooccurrence[i, j]`` is the fraction of fingerprints that have both bits set.
    """
    mean = cooccurrence.diagonal()
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(std, std)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, n_groups)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost exact thresholds per partition and fingerprint by dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the maximum
    distance. Each partition uses ``threshold + 1`` units of a total budget of that distance plus 1.
    """
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(len(partition_costs))
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    n_fingerprints = costs.shape[2]
    remaining = np.full(n_fingerprints, costs.shape[1] - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _choose_partition_count(n_indexed: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer partitions need more probes, but keep the buckets of a large corpus small.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        budgets = map(len, np.array_split(range(max_distance + 1), n_partitions))
        n_probes = sum(math.comb(width, d) for budget in budgets for d in range(budget))
        return (n_partitions + n_probes) * PROBE_COST + n_probes * n_indexed / 2**width

    return min(range(1, max_distance + 2), key=estimate_cost)


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    byte_matrix = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(byte_matrix, axis=1, bitorder="little")


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    matrix = bits.astype(np.float64)
    return (matrix.T @ matrix).astype(np.int64).ravel()


def _pack_selected_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _build_flip_masks(bits: list[int] | range, n_flipped: int) -> np.ndarray:
    """Return every mask with exactly ``n_flipped`` of the given bits set."""
    masks = [
        sum(1 << bit for bit in positions)
        for positions in combinations(bits, n_flipped)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _aggregate_bit_counts(
    fingerprints: DataFrame, n_cells: int, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the ``n_cells`` counts elementwise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count_fn(_to_bit_matrix(batch["fingerprint"].to_numpy()))
            for batch in batches
        )
        sums = sum(batch_counts, np.zeros(n_cells, np.int64))
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums != 0]})

    partial_sums = map_arrow_partitions(
        fingerprints.select("fingerprint"), sum_partition, "cell bigint, n bigint"
    )
    aggregated = aggregate_by(partial_sums, ["cell"], {"n": "sum(n)"}).toArrow()
    sums = np.zeros(n_cells)
    sums[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return sums


def _iter_bucket_entries(
    partitions: list[BitPartition],
    n_indexed: int,
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the index rows and probe rows for each fingerprint.

    There is one index row per bit partition and one probe row per bucket within the thresholds.
    """

    def build_entries(
        values: np.ndarray, mask: np.ndarray, flip_masks: np.ndarray, is_probe: bool
    ):
        buckets = ((values & mask)[:, None] ^ flip_masks).ravel()
        columns = [
            buckets,
            np.repeat(values, len(flip_masks)),
            np.full(len(buckets), is_probe),
        ]
        return pa.record_batch(columns, ["bucket", "fingerprint", "probe"])

    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        bits = _to_bit_matrix(values)
        costs = np.stack([p.costs(bits, n_indexed, max_distance) for p in partitions])
        for partition, thresholds in zip(partitions, allocate_thresholds(costs)):
            mask = _build_flip_masks(partition.bits, len(partition.bits))
            yield build_entries(
                values, mask, _build_flip_masks(partition.bits, 0), False
            )
            for d in range(thresholds.max(initial=-1) + 1):
                yield build_entries(
                    values[thresholds >= d],
                    mask,
                    _build_flip_masks(partition.bits, d),
                    True,
                )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Add a ``tile`` column so each (probe, indexed row) pair in a bucket is in exactly one tile."""
    block_count_exprs = {
        name: f"greatest(ceil(count_if({predicate}) / {tile_rows}), 1)"
        for name, predicate in (("n_down", "probe"), ("n_across", "NOT probe"))
    }
    skewed_buckets = aggregate_by(entries, ["bucket"], block_count_exprs).filter(
        "n_down * n_across > 1"
    )
    skewed_buckets = materialise_to_parquet(skewed_buckets, "crowded-buckets")
    if skewed_buckets.isEmpty():
        return entries.selectExpr("*", "0L AS tile")
    probe_block_expr = "IF(probe, pmod(xxhash64(fingerprint), n_down), other)"
    index_block_expr = "IF(probe, other, pmod(xxhash64(fingerprint), n_across))"
    return (
        salted_left_join(entries, skewed_buckets, "bucket", "fingerprint")
        .fillna(1, list(block_count_exprs))
        .selectExpr(
            "*", "explode(sequence(0, IF(probe, n_across, n_down) - 1)) AS other"
        )
        .selectExpr(
            *entries.columns,
            f"{probe_block_expr} * n_across + {index_block_expr} AS tile",
        )
    )


def _verify(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        values = batch["fingerprint"].to_numpy()
        tile_starts = _find_tile_starts(batch)
        is_probe = batch["probe"].to_numpy(zero_copy_only=False)
        tile_ids = counts_to_group_ids(np.diff(tile_starts, append=len(values)))
        n_indexed = np.bincount(tile_ids[~is_probe], minlength=len(tile_starts))
        probes = values[is_probe]
        starts = tile_starts[tile_ids[is_probe]]
        n_candidates = n_indexed[tile_ids[is_probe]]
        for chunk in iter_chunk_slices(n_candidates, _CANDIDATE_BATCH_SIZE):
            a = np.repeat(probes[chunk], n_candidates[chunk])
            b = values[concat_ranges(starts[chunk], n_candidates[chunk])]
            # Each matching pair is found in both directions, so keep only one.
            is_match = (a > b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(reduce_to_spanning_stars(a[is_match], b[is_match])), ["a", "b"]
            )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.union1d(
        find_run_starts(batch["bucket"].to_numpy()),
        find_run_starts(batch["tile"].to_numpy()),
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that every batch ends on a tile boundary."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_starts(combined)[-1]
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending
