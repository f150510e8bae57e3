"""Isolation of the few hot keys, so that the remaining keys need no skew handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows are hot. This also limits the broadcast to one key per MAX_KEY_ROWS rows.
MAX_KEY_ROWS = 20_000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (regular-key rows, hot-key rows). Null is treated like any other key.

    A regular key's rows can go directly to one task in a single shuffle. A hot key's rows must
    be reduced first, which takes additional shuffles.
    """
    key_counts = df.groupBy(key).count()
    hot_keys = F.broadcast(
        key_counts.filter(f"count > {MAX_KEY_ROWS}").selectExpr(f"{key} AS _hot")
    )
    is_hot = F.expr(f"{key} <=> _hot")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )
