"""Arithmetic expressions with the null handling shared by all features.

Null operands propagate to the result, comparisons with null are treated as false, and the sum
of all-null values is zero.
"""

from collections.abc import Sequence

from creditloom.functions.sql import literal

# Added to every feature ratio's denominator, so division by zero gives a large value, not null.
RATIO_EPSILON = 1e-5


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Compute a feature ratio, adding an epsilon to handle a zero denominator."""
    return f"try_divide({numerator}, {denominator} + {literal(RATIO_EPSILON)})"


def non_negative(expr: str) -> str:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return f"IF(({expr}) <= 0, 0, {expr})"


def total(expr: str) -> str:
    """Build a sum aggregate that returns zero for empty or all-null input."""
    return f"coalesce(sum({expr}), 0)"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def row_statistics(exprs: Sequence[str]) -> dict[str, str]:
    """Build row-wise mean, min, max, sample standard deviation and product over a few columns.

    Nulls are ignored. If all values are null, the product is 1 and the other statistics are null.
    """
    count_expr = "(" + " + ".join(flag(f"{expr} IS NOT NULL") for expr in exprs) + ")"
    sum_expr = " + ".join(f"coalesce({expr}, 0D)" for expr in exprs)
    mean_expr = f"try_divide({sum_expr}, {count_expr})"
    sum_squares_expr = " + ".join(
        f"coalesce(pow({expr} - {mean_expr}, 2), 0D)" for expr in exprs
    )
    # The trailing NULL lets least and greatest accept a single column.
    sql_args = ", ".join([*exprs, "NULL"])
    return {
        "mean": mean_expr,
        "min": f"least({sql_args})",
        "max": f"greatest({sql_args})",
        "std": f"IF({count_expr} > 1, sqrt(({sum_squares_expr}) / ({count_expr} - 1)), NULL)",
        "product": " * ".join(f"coalesce({expr}, 1D)" for expr in exprs),
    }
