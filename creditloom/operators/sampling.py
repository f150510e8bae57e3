"""Exact stratified splits and class weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import literal
from creditloom.operators.frames import aggregate_by
from creditloom.sources.schemas import CLIENT_KEY, LABEL

SEED = 42
N_FOLDS = 5
HOLDOUT_SHARE = 0.2

# Rows are ranked within 2 ** 14 buckets per class, which also caps the broadcast offset table size.
_BUCKET_BITS = 14


def with_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED, key: str = CLIENT_KEY
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    return _assign_stratified(df, f"int(_rank % {n_folds}) + 1 AS fold", seed, key)


def with_holdout(
    df: DataFrame,
    fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
    key: str = CLIENT_KEY,
) -> DataFrame:
    """Add ``split``: ``holdout`` for ``fraction`` of each class (rounded), otherwise ``train``."""
    is_holdout = f"_rank < round(_class_size * {literal(fraction)})"
    return _assign_stratified(
        df, f"IF({is_holdout}, 'holdout', 'train') AS split", seed, key
    )


def _assign_stratified(
    df: DataFrame, assignment_expr: str, seed: int, key: str
) -> DataFrame:
    """Rank rows within each class by a hash of the unique key and derive a column from the rank.

    The result is deterministic for the given keys and seed. Hashes are uniform, so their leading
    bits split a class into evenly sized buckets. Buckets are ranked in parallel, then offset by
    the row count of the preceding buckets.
    """
    hash_expr = f"xxhash64({seed}, {key})"
    bucketed = df.selectExpr(
        "*", f"shiftright({hash_expr}, {64 - _BUCKET_BITS}) AS _bucket"
    )
    offsets = aggregate_by(bucketed, [LABEL, "_bucket"], {"n": "count(*)"}).selectExpr(
        LABEL,
        "_bucket",
        f"sum(n) OVER (PARTITION BY {LABEL} ORDER BY _bucket) - n AS _offset",
        f"sum(n) OVER (PARTITION BY {LABEL}) AS _class_size",
    )
    rank_in_bucket = (
        f"row_number() OVER (PARTITION BY {LABEL}, _bucket ORDER BY {hash_expr}, {key})"
    )
    return (
        bucketed.join(F.broadcast(offsets), [LABEL, "_bucket"])
        .selectExpr("*", f"_offset + {rank_in_bucket} - 1 AS _rank")
        .selectExpr(*df.columns, assignment_expr)
    )


def split_balance(df: DataFrame, split_column: str = "split") -> DataFrame:
    """Return the row count and default rate of each split."""
    return aggregate_by(
        df,
        [split_column],
        {"split_rows": "count(*)", "split_default_rate": f"avg({LABEL})"},
    )


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the counts of repaid and defaulted loans."""
    return tuple(
        df.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)").first()
    )


def balanced_weight_expr(n_repaid: int, n_defaults: int) -> str:
    """Build a sample weight expression that gives each class half of the total weight."""
    class_size = f"IF({LABEL} = 1, {n_defaults}D, {n_repaid}D)"
    return f"try_divide({n_repaid + n_defaults}D, 2 * {class_size})"


def fixed_weight_expr(positive_weight: float) -> str:
    """Build a sample weight expression: ``positive_weight`` for defaulted loans, otherwise 1."""
    return f"IF({LABEL} = 1, {literal(float(positive_weight))}, 1D)"
