"""Joins that preserve row counts and handle key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import literal, quote_identifier
from creditloom.sources.scratch import cut_lineage

SALT = "_salt"
N_SALTS = 1024

# Maximum number of keys to broadcast, at 8 bytes each.
MAX_BROADCAST_KEYS = 4_000_000


def join_one_to_one(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    key: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Left-join each table on ``key``, failing the job with the table's name if a join fans out.

    The check is part of the query plan. It reuses the partitioning and sort order that the join
    already needs, instead of counting rows before and after in separate passes.

    Pass ``n_partitions`` to run the join in the desired output partitioning by key, which avoids
    shuffling the wide result. If ``df`` is small, the tables are then prefiltered to its keys so
    that large tables are not shuffled into too few partitions.
    """
    packed = df.selectExpr(key, "struct(*) AS _row")
    if n_partitions:
        packed = packed.repartition(n_partitions, key)
        filtered = _prefilter_by_keys(tables, df, key)
        tables = {
            name: table.repartition(n_partitions, key)
            for name, table in filtered.items()
        }
    # Spark tracks partitioning on the join key itself, not on its copy inside the struct.
    left_cols = (
        key if name == key else f"_row.{quote_identifier(name)}" for name in df.columns
    )
    return _join_as_structs(packed, tables, key).selectExpr(
        *left_cols, *(f"{name}.*" for name in tables)
    )


def look_up(
    df: DataFrame, tables: Mapping[str, DataFrame], key: str, row_id: Sequence[str]
) -> DataFrame:
    """Run a salted ``join_one_to_one`` for rows whose join key may be null, duplicated or skewed.

    Only the distinct (key, salt) pairs are joined to the tables, and ``df`` is then joined on the
    pair. This spreads a hot key over many tasks without replicating the features of rare keys. If
    there are few pairs, their keys are broadcast to prefilter the tables before any shuffle.
    """
    salted_keys = cut_lineage(df.selectExpr(key, salt_expr(row_id)).dropna().distinct())
    tables = _prefilter_by_keys(tables, salted_keys, key)
    packed = df.selectExpr(key, salt_expr(row_id), "struct(*) AS _row")
    joined = packed.join(
        _join_as_structs(salted_keys, tables, key), [key, SALT], "left"
    )
    return joined.selectExpr("_row.*", *(f"{name}.*" for name in tables))


def recompute_keys(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``aggregate_fn(df)``, which has one row per key, for only the keys in ``changes``.

    A small key set is broadcast to filter ``df`` first. A large one is applied after aggregation,
    since shuffling the raw rows would send all of a hot key's rows to one task.
    """
    changed_keys = cut_lineage(changes.select(key).distinct())
    if changed_keys.count() <= MAX_BROADCAST_KEYS:
        return aggregate_fn(df.join(F.broadcast(changed_keys), key, "left_semi"))
    return aggregate_fn(df).join(changed_keys, key)


def salt_expr(row_id: Sequence[str]) -> str:
    """Build a salt expression that spreads a key's rows and is deterministic across task retries."""
    return f"pmod(xxhash64({', '.join(row_id)}), {N_SALTS}) AS {SALT}"


def _prefilter_by_keys(
    tables: Mapping[str, DataFrame], df: DataFrame, key: str
) -> Mapping[str, DataFrame]:
    """Semi-join each table to the keys of ``df``, if ``df`` is small enough to broadcast."""
    if df.count() > MAX_BROADCAST_KEYS:
        return tables
    keys = F.broadcast(df.select(key))
    return {name: table.join(keys, key, "left_semi") for name, table in tables.items()}


def _join_as_structs(
    df: DataFrame, tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Left-join each table as one struct column, which is copied whole instead of field by field."""
    checks = ["true"]
    for name, table in tables.items():
        with_counts = table.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {key}) AS _copies"
        )
        struct_expr = f"struct(* EXCEPT ({key}, _copies)) AS {name}"
        df = df.join(
            with_counts.selectExpr(key, struct_expr, f"_copies AS {name}_copies"),
            key,
            "left",
        )
        error_message = literal(
            f"Joining {name} changes the number of rows: it repeats {key} "
        )
        checks.append(
            f"IF({name}_copies > 1, raise_error({error_message} || string({key})), true)"
        )
    return df.filter(" AND ".join(checks))
