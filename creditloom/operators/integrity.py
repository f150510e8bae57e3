"""Grain, referential integrity and leakage checks to run before relying on any feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.errors import GrainError
from creditloom.functions.arithmetic import total
from creditloom.operators.frames import profile_columns, aggregate_by, union_with_label


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any table, with a row count column for each table.

    Aggregating a union takes one shuffle instead of a join per table, and map-side aggregation
    reduces even a hot key to one row per partition before that shuffle.
    """
    keys = union_with_label(
        dict(enumerate(df.select(key) for df in tables.values())), "origin"
    )
    count_exprs = {
        name: f"count_if(origin = {index})" for index, name in enumerate(tables)
    }
    return aggregate_by(keys, [key], count_exprs)


def grain_report(
    base: DataFrame, candidates: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report the fan-out of left-joining each candidate to ``base``, without running the join."""
    report = profile_columns(
        count_rows_per_key({"_base": base, **candidates}, key),
        list(candidates),
        lambda name: {
            "rows_before": total("_base"),
            "n_matched": total(f"IF({name} > 0, _base, 0)"),
            "n_multiplied": total(f"IF({name} > 1, _base, 0)"),
            "rows_after": total(f"_base * greatest({name}, 1)"),
        },
    )
    return report.selectExpr(
        "column_name AS table_name",
        "* EXCEPT (column_name, n_rows)",
        "rows_after = rows_before AS passed",
    )


def require_grain(report: DataFrame, table_names: Sequence[str]) -> None:
    """Raise ``GrainError`` if any of the named tables failed in a ``grain_report``."""
    failed_tables = [row.table_name for row in report.filter("NOT passed").collect()]
    violations = [name for name in table_names if name in failed_tables]
    if violations:
        raise GrainError(
            f"A join by client would multiply rows: {', '.join(violations)}."
        )


def orphan_report(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report total and orphaned rows and keys, and the maximum rows per key, per child table."""
    report = profile_columns(
        count_rows_per_key({"_parent": parent, **children}, key),
        list(children),
        lambda name: {
            "child_rows": total(name),
            "n_keys": f"count_if({name} > 0)",
            "orphan_rows": total(f"IF(_parent = 0, {name}, 0)"),
            "orphan_keys": f"count_if({name} > 0 AND _parent = 0)",
            "max_rows_per_key": f"coalesce(max({name}), 0)",
        },
    )
    return report.selectExpr(
        "column_name AS child_table",
        f"'{key}' AS key_column",
        "child_rows AS n_rows",
        "* EXCEPT (column_name, n_rows, child_rows)",
    )


def leakage_report(history: DataFrame, offset_col: str, account_col: str) -> DataFrame:
    """Return a one-row summary of the history dated on or after the application."""
    # All past rows collapse into one group, so only leaking accounts are shuffled.
    by_account = aggregate_by(
        history.selectExpr(
            f"{offset_col} AS at",
            f"IF({offset_col} >= 0, {account_col}, NULL) AS account",
        ),
        ["account"],
        {
            "n_past": "count_if(at < 0)",
            "n_leaking": "count_if(at >= 0)",
            "n_undated": "count_if(at IS NULL)",
            "latest": "max(at)",
        },
    )
    return by_account.selectExpr(
        f"'{offset_col}' AS column_name",
        *(f"{total(name)} AS {name}" for name in ("n_past", "n_leaking", "n_undated")),
        "count(account) AS leaking_accounts",
        "double(max(latest)) AS max_offset",
    )
