"""Distributed ranking and running totals that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import alias_expressions
from creditloom.operators.frames import with_sql_columns, aggregate_by
from creditloom.sources.scratch import cut_lineage

# Running totals are computed in blocks of at most 2 ** 16 rows.
BLOCK_BITS = 16


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows per key in the given SQL order, ranked from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle, so a key with a third
    of all rows still shuffles at most ``n`` of them from each input partition.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given SQL order."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add exact ``<count>_before`` and ``<count>_total`` columns for groups of any size.

    ``df`` must have one row per group and ``order_col`` value, and no null group keys.
    ``_before`` sums the group's rows that have a smaller value, with nulls sorted first.

    A plain window would sort each group in a single task. Instead, a distributed sort is split
    into blocks, each block is summed independently, and only the block totals are combined.
    """
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    sorted_df = cut_lineage(
        df.repartitionByRange(*group_cols, order_col)
        .sortWithinPartitions(*group_cols, order_col)
        .selectExpr(
            "*", f"monotonically_increasing_id() >> {BLOCK_BITS} AS _block", "0 AS _all"
        )
    )
    keys = list(group_cols) or ["_all"]
    group_window = f"PARTITION BY {', '.join(keys)}"
    prior_blocks_window = f"{group_window} ORDER BY _block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_window = (
        f"{group_window}, _block ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    )

    block_exprs, row_exprs = {}, {}
    for name in count_cols:
        block_exprs[f"{name}_offset"] = (
            f"coalesce(sum({name}) OVER ({prior_blocks_window}), 0)"
        )
        block_exprs[f"{name}_total"] = f"sum({name}) OVER ({group_window})"
        row_exprs[f"{name}_before"] = (
            f"{name}_offset + sum({name}) OVER ({running_window}) - {name}"
        )
        row_exprs[f"{name}_total"] = f"{name}_total"

    if sorted_df.rdd.getNumPartitions() <= 1:
        # Spark fit all the data into one partition, so the join can be skipped.
        with_offsets = with_sql_columns(sorted_df, block_exprs)
    else:
        block_totals = aggregate_by(
            sorted_df, [*keys, "_block"], {c: f"sum({c})" for c in count_cols}
        )
        # Spark underestimates the size of aggregates over exploded rows and might broadcast them.
        offsets = (
            with_sql_columns(block_totals, block_exprs)
            .drop(*count_cols)
            .hint("shuffle_hash")
        )
        with_offsets = sorted_df.join(offsets, [*keys, "_block"])
    return with_offsets.selectExpr(*df.columns, *alias_expressions(row_exprs))
