"""DataFrame helpers for reshaping wide tables and building reports."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructType

from creditloom.functions.sql import (
    alias_expressions,
    as_columns,
    as_double,
    inline_rows,
    literal,
    literals,
    quote_identifier,
)

# Whole-stage codegen only fuses a scan and an aggregation for up to 100 fields.
_COLUMNS_PER_SCAN = 32


def numeric_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, NumericType, excluding)


def text_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, StringType, excluding)


def _columns_of_type(
    df: DataFrame, data_type: type, excluding: Sequence[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in excluding
    ]


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace or append columns using SQL expression strings, like ``withColumns``."""
    if exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(exprs))
    existing_cols = {name: quote_identifier(name) for name in df.columns}
    return df.selectExpr(*alias_expressions({**existing_cols, **exprs}))


def aggregate_by(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(*as_columns(agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending each one's mapping key as ``label_col``."""
    return union_all(
        df.selectExpr(f"{literal(key)} AS {label_col}", "*") for key, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local relation, which unlike a parallelised list needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def fill_missing_keys(
    report: DataFrame,
    key: str,
    key_values: Iterable[str],
    zero_fill_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key value; added rows have 0 in ``zero_fill_cols`` and null elsewhere."""
    all_keys = create_local_df(
        report.sparkSession, ((value,) for value in key_values), f"{key} string"
    )
    joined = all_keys.join(report, key, "left")
    return with_sql_columns(
        joined, {name: f"coalesce({name}, 0)" for name in zero_fill_cols}
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_fn: Callable[[str], str] = as_double,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``keep``, ``column_no``, ``column_name`` and ``value``.

    ``value_fn`` maps a column name to a SQL expression, whose type must match across columns.
    """
    return (
        df.selectExpr(*keep, f"array({', '.join(map(value_fn, columns))}) AS _cells")
        .selectExpr(*keep, "posexplode_outer(_cells) AS (column_no, value)")
        .selectExpr("*", _column_name_expr(columns))
    )


def aggregate_melted(
    melted: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate the output of ``melt`` by ``column_name`` and ``keys``.

    Grouping uses the column index, which is much cheaper to hash than the name.
    """
    aggregated = aggregate_by(melted, ["column_no", *keys], agg_exprs)
    return aggregated.selectExpr(_column_name_expr(columns), "* EXCEPT (column_no)")


def _column_name_expr(columns: Sequence[str]) -> str:
    return f"array({literals(columns)})[column_no] AS column_name"


def profile_columns(
    df: DataFrame, columns: Sequence[str], stats_fn: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and statistics for each column, even if ``df`` is empty.

    ``stats_fn`` returns the named aggregates for a column. Wide tables are scanned in batches of
    columns, so a columnar source is still read only once.
    """

    def profile_batch(batch_cols: Sequence[str]) -> DataFrame:
        agg_exprs = {"n_rows": "count(*)"}
        output_rows = []
        for index, name in enumerate(batch_cols):
            row = {"column_name": literal(name), "n_rows": "n_rows"}
            for stat_name, agg_expr in stats_fn(name).items():
                row[stat_name] = f"{stat_name}_{index}"
                agg_exprs[row[stat_name]] = agg_expr
            output_rows.append(row)
        return df.selectExpr(*alias_expressions(agg_exprs)).selectExpr(
            inline_rows(output_rows)
        )

    starts = range(0, len(columns), _COLUMNS_PER_SCAN)
    return union_all(
        profile_batch(columns[start : start + _COLUMNS_PER_SCAN]) for start in starts
    )


def collect_timestamp_literal(df: DataFrame, agg_expr: str) -> str:
    """Collect a timestamp aggregate as a SQL literal, enabling data skipping in later scans."""
    micros = df.selectExpr(f"unix_micros(timestamp({agg_expr}))").first()[0]
    return f"timestamp_micros(bigint({literal(micros)}))"


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    A large table already has enough partitions and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
