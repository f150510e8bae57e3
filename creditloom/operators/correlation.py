"""Pearson correlations over pairwise-complete rows, without imputation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from creditloom.functions.sql import as_double, literals
from creditloom.operators import comoments
from creditloom.operators.frames import (
    melt,
    aggregate_by,
    aggregate_melted,
    fill_missing_keys,
)
from creditloom.sources.schemas import LABEL


def label_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's ``n_values`` and its ``correlation`` with the default label.

    The label is binary, so the correlation is derived from each class's count, mean and variance.
    It is null if the feature or the label is constant.
    """
    class_stats_df = aggregate_melted(
        melt(df, features, keep=[LABEL]).filter("value IS NOT NULL"),
        features,
        [LABEL],
        {
            "n": "count(*)",
            "mean": "sum(value) / count(*)",
            "variance": "var_pop(value)",
            "low": "min(value)",
            "high": "max(value)",
        },
    )
    mean_diff_expr = f"sum(IF({LABEL} = 1, mean, -mean))"
    between_class_expr = (
        f"({mean_diff_expr} * sqrt(sum(n * {LABEL}) / sum(n) * sum(n * (1 - {LABEL}))))"
    )
    pearson_expr = f"try_divide({between_class_expr}, sqrt(sum(n * variance) + pow({between_class_expr}, 2)))"
    correlations_df = aggregate_by(
        class_stats_df.withColumnRenamed("column_name", "feature"),
        ["feature"],
        {
            "n_values": "sum(n)",
            "correlation": f"IF(count(*) = 2 AND min(low) < max(high), {pearson_expr}, NULL)",
        },
    )
    return fill_missing_keys(correlations_df, "feature", features, ["n_values"])


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n_rows`` and ``correlation`` for each column pair.

    Pairs in which either column has zero variance are omitted. The table is scanned once, and each
    task emits at most one row per pair.
    """
    sorted_cols = sorted(columns)
    numeric_df = df.selectExpr(
        *(f"{as_double(name)} AS c{i}" for i, name in enumerate(sorted_cols))
    )
    partial_moments_df = numeric_df.mapInArrow(
        partial(comoments.pair_moments, width=len(sorted_cols)), comoments.PAIR_SCHEMA
    )
    # Shift by the minimum partition mean so a constant column keeps exactly zero variance.
    shifted_df = partial_moments_df.selectExpr(
        "*",
        "mean_a - min(mean_a) OVER (PARTITION BY a, b) AS gap_a",
        "mean_b - min(mean_b) OVER (PARTITION BY a, b) AS gap_b",
    )

    def build_pooled_sum_expr(moment_col: str, x: str, y: str) -> str:
        return f"sum({moment_col}) + sum(n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n)"

    pairs_df = aggregate_by(
        shifted_df,
        ["a", "b"],
        {
            "n_rows": "bigint(sum(n))",
            "squares_a": build_pooled_sum_expr("squares_a", "gap_a", "gap_a"),
            "squares_b": build_pooled_sum_expr("squares_b", "gap_b", "gap_b"),
            "products": build_pooled_sum_expr("products", "gap_a", "gap_b"),
        },
    )
    pearson_expr = "try_divide(products, sqrt(squares_a) * sqrt(squares_b))"
    return pairs_df.filter("squares_a > 0 AND squares_b > 0").selectExpr(
        f"array({literals(sorted_cols)})[int(a)] AS column_a",
        f"array({literals(sorted_cols)})[int(b)] AS column_b",
        "n_rows",
        f"least(greatest({pearson_expr}, -1), 1) AS correlation",
    )
