"""Distribution drift between a model's training population and a new population."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import as_double, literal, quote_identifier
from creditloom.operators.frames import (
    melt,
    numeric_columns,
    aggregate_by,
    aggregate_melted,
    union_all,
    union_with_label,
    fill_missing_keys,
)
from creditloom.operators.ordering import with_running_totals

# Lower bound on a bin's share of rows, which keeps the logarithm finite.
MIN_SHARE = 1e-4


def population_stability(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (``psi``) and bin count for each column.

    Numeric columns are binned by the exact quantiles of ``baseline_df``. Each category gets its
    own bin, as does null. As a rule of thumb, a PSI above 0.25 calls for retraining.
    """
    quoted_cols = [quote_identifier(name) for name in columns]
    combined = union_with_label(
        {
            0: baseline_df.selectExpr(*quoted_cols),
            1: current_df.selectExpr(*quoted_cols),
        },
        "_is_new",
    )
    numeric_cols = numeric_columns(combined, excluding=["_is_new"])
    categorical_cols = [name for name in columns if name not in numeric_cols]
    bin_dfs = []
    if numeric_cols:
        bin_dfs.append(
            _assign_quantile_bins(
                _value_counts(combined, numeric_cols, as_double), n_bins
            )
        )
    if categorical_cols:
        bin_dfs.append(
            _value_counts(
                combined,
                categorical_cols,
                lambda name: f"string({quote_identifier(name)})",
            )
        )

    counts = union_all(
        df.select("column_name", "n_old", "n_new") for df in bin_dfs
    ).withColumns(
        {
            "all_old": baseline_df.selectExpr("count(*)").scalar(),
            "all_new": current_df.selectExpr("count(*)").scalar(),
        }
    )
    shares = counts.selectExpr(
        "column_name",
        f"IF(all_old > 0, greatest(n_old / all_old, {literal(MIN_SHARE)}), NULL) AS p",
        f"IF(all_new > 0, greatest(n_new / all_new, {literal(MIN_SHARE)}), NULL) AS q",
    )
    report = aggregate_by(
        shares,
        ["column_name"],
        {"n_bins": "count(*)", "psi": "sum((q - p) * ln(q / p))"},
    )
    return fill_missing_keys(report, "column_name", columns, ["n_bins"])


def _value_counts(
    df: DataFrame, columns: Sequence[str], value_fn: Callable[[str], str]
) -> DataFrame:
    agg_exprs = {"n_old": "sum(1 - _is_new)", "n_new": "sum(_is_new)"}
    return aggregate_melted(
        melt(df, columns, value_fn, ["_is_new"]), columns, ["value"], agg_exprs
    )


def _assign_quantile_bins(counts: DataFrame, n_bins: int) -> DataFrame:
    """Sum counts by quantile bin. A value reaches bin j once j / n_bins of the baseline is lower."""
    weighted = counts.selectExpr("*", "IF(value IS NULL, 0, n_old) AS n")
    bin_index = f"least({n_bins} * n_before DIV greatest(n_total, 1), {n_bins - 1})"
    binned = with_running_totals(weighted, ["column_name"], "value", ["n"]).selectExpr(
        "*", f"IF(value IS NULL, -1, {bin_index}) AS bin"
    )
    return aggregate_by(
        binned, ["column_name", "bin"], {"n_old": "sum(n_old)", "n_new": "sum(n_new)"}
    )
