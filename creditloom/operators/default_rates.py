"""Default rates segmented by application columns and features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arithmetic import total
from creditloom.functions.sql import (
    alias_expressions,
    as_double,
    literal,
    quote_identifier,
)
from creditloom.operators.costs import DEFAULT_COSTS, CostAssumptions
from creditloom.operators.encoding import NULL_CATEGORY
from creditloom.operators.frames import (
    profile_columns,
    melt,
    aggregate_by,
    aggregate_melted,
)
from creditloom.operators.integrity import count_rows_per_key
from creditloom.operators.ordering import with_running_totals
from creditloom.sources.schemas import CLIENT_KEY, LABEL

_POOLED_AGGREGATES = {
    "n_rows": "sum(n_rows)",
    "n_defaults": "sum(n_defaults)",
    "default_rate": "sum(n_defaults) / sum(n_rows)",
}


def by_category(
    applications: DataFrame,
    columns: Sequence[str],
    costs: CostAssumptions = DEFAULT_COSTS,
) -> DataFrame:
    """Compute the default rate, lift over the overall rate, and loss per column and category."""
    melted = melt(
        applications,
        columns,
        lambda name: f"coalesce({quote_identifier(name)}, {literal(NULL_CATEGORY)})",
        keep=[LABEL, "amt_credit"],
    )
    defaulted_credit = total(f"IF({LABEL} = 1, amt_credit, NULL)")
    rates = aggregate_melted(
        melted.withColumnRenamed("value", "category"),
        columns,
        ["category"],
        {
            "n_rows": "count(*)",
            "n_defaults": f"sum({LABEL})",
            "default_rate": f"avg({LABEL})",
            "default_loss": f"{literal(1.0 - costs.recovery_rate)} * {defaulted_credit}",
        },
    )
    overall_rate = applications.selectExpr(f"avg({LABEL})").scalar()
    return rates.select(
        *("column_name", "category", "n_rows", "n_defaults", "default_rate"),
        F.try_divide("default_rate", overall_rate).alias("lift"),
        "default_loss",
    )


def by_missingness(applications: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row counts and default rates for the null and non-null rows of each column."""
    counts = profile_columns(
        applications,
        columns,
        lambda name: {
            "n_present": f"count({quote_identifier(name)})",
            "defaults_present": f"count(IF({LABEL} = 1, {quote_identifier(name)}, NULL))",
            "defaults": f"sum({LABEL})",
        },
    )
    return counts.selectExpr(
        "column_name",
        "n_rows - n_present AS n_missing",
        "n_present",
        "try_divide(defaults - defaults_present, n_rows - n_present) AS rate_missing",
        "try_divide(defaults_present, n_present) AS rate_present",
    )


def by_decile(
    applications: DataFrame, features: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Compute the default rate per feature and exact decile. Nulls are assigned to decile 0.

    Ties share a decile. Values are rounded first so floating-point noise does not split them.
    """
    melted = melt(
        applications,
        features,
        lambda name: f"round({as_double(name)}, {decimals})",
        keep=[LABEL],
    )
    agg_exprs = {
        "n": "count(value)",
        "n_rows": "count(*)",
        "n_defaults": f"sum({LABEL})",
    }
    counts = aggregate_melted(melted, features, ["value"], agg_exprs)
    counts = counts.withColumnRenamed("column_name", "feature")
    binned = with_running_totals(counts, ["feature"], "value", ["n"]).selectExpr(
        "*", "IF(value IS NULL, 0, int(10 * n_before DIV n_total) + 1) AS decile"
    )
    min_max_exprs = {"min_value": "min(value)", "max_value": "max(value)"}
    return aggregate_by(
        binned, ["feature", "decile"], {**_POOLED_AGGREGATES, **min_max_exprs}
    )


def by_presence(
    applications: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the default rate for each combination of history tables that clients appear in."""
    outcomes = {
        "n_rows": applications,
        "n_defaults": applications.filter(f"{LABEL} = 1"),
    }
    clients = count_rows_per_key({**outcomes, **histories}, CLIENT_KEY).filter(
        "n_rows > 0"
    )
    flags = alias_expressions({name: f"{name} > 0" for name in histories})
    return aggregate_by(
        clients.selectExpr(*flags, *outcomes), list(histories), _POOLED_AGGREGATES
    )
