"""Single-pass aggregation of a history table over multiple lookback horizons.

A horizon is a row predicate, such as "among the latest six" or "due in the last 90 days".
Two strategies give the same result. ``build_aggregate_exprs`` uses conditional aggregation,
which suits a few rows per key. ``Rollup`` pre-aggregates rows by horizon membership, which
reduces per-row work and shuffle size for long histories.

Statistics ignore nulls. Sums and counts are 0 when a horizon has rows but only null values, and
everything is null when it has no rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import flag, total
from creditloom.functions.sql import alias_expressions
from creditloom.operators.frames import with_sql_columns, aggregate_by

# Statistic -> (aggregate template, input expression for a row within the horizon).
_DIRECT_AGGREGATES = {
    "mean": ("avg({})", "{}"),
    "min": ("min({})", "{}"),
    "max": ("max({})", "{}"),
    "std": ("stddev_samp({})", "{}"),
    "sum": ("sum({})", "coalesce({}, 0)"),
    "count": ("sum({})", flag("{} IS NOT NULL")),
    "nunique": ("count(DISTINCT {})", "{}"),
}

# Partial aggregate -> (aggregate template, function that merges partials with equal means).
_PARTIAL_AGGREGATES = {
    "n": ("count({0})", "sum"),
    "total": (total("{0}"), "sum"),
    "centre": ("avg({0})", None),
    "scatter": ("var_pop({0}) * count({0})", "sum"),
    "low": ("min({0})", "min"),
    "high": ("max({0})", "max"),
}
_FINAL_AGGREGATES = {
    "mean": "try_divide(sum({total}) {over}, sum({n}) {over})",
    "min": "min({low}) {over}",
    "max": "max({high}) {over}",
    "std": """
        CASE WHEN sum({n}) < 2 THEN NULL
             WHEN min({low}) = max({high}) THEN 0
             ELSE sqrt(sum({scatter} + {n} * pow({centre} - {pooled}, 2)) / (sum({n}) - 1)) END""",
    "sum": "sum({total}) {over}",
    "count": "sum({n}) {over}",
    "nunique": "count(DISTINCT {value})",
}
_POOLED_MEAN = "try_divide(sum({n} * {centre}) {over}, sum({n}) {over})"


@dataclass(frozen=True)
class Horizon:
    """A SQL row predicate and the name suffix of the features computed over the matching rows."""

    suffix: str
    condition: str


@dataclass(frozen=True)
class Statistic:
    """A named mean, min, max, std (sample), sum, count or nunique of one column."""

    name: str
    function: str
    column: str
    horizon: Horizon | None = None


def build_statistics(
    column: str, *functions: str, name: str | None = None
) -> list[Statistic]:
    """Build one statistic of ``column`` per function, named ``<name or column>_<function>``."""
    return [
        Statistic(f"{name or column}_{function}", function, column)
        for function in functions
    ]


def last_n_horizons(rank_col: str, sizes: Iterable[int], suffix: str) -> list[Horizon]:
    """Build horizons of the latest N rows from a 1-based rank. N fills ``{}`` in ``suffix``."""
    return [Horizon(suffix.format(size), f"{rank_col} <= {size}") for size in sizes]


def lookback_horizons(
    offset_col: str, lengths: Iterable[int], suffix: str
) -> list[Horizon]:
    """Build horizons of the last N days or months, start inclusive. N fills ``{}`` in ``suffix``."""
    return [
        Horizon(suffix.format(length), f"{offset_col} >= {-length}")
        for length in lengths
    ]


def over(horizons: Sequence[Horizon], *statistics: Statistic) -> list[Statistic]:
    """Copy the statistics for each horizon, appending its suffix to their names."""
    return [
        replace(statistic, name=statistic.name + horizon.suffix, horizon=horizon)
        for horizon in horizons
        for statistic in statistics
    ]


def names(statistics: Iterable[Statistic]) -> list[str]:
    """Return the output column names of the statistics."""
    return [statistic.name for statistic in statistics]


def build_aggregate_exprs(statistics: Iterable[Statistic]) -> dict[str, str]:
    """Map each statistic's name to its SQL aggregate expression."""
    agg_exprs = {}
    for statistic in statistics:
        agg_template, input_template = _DIRECT_AGGREGATES[statistic.function]
        input_expr = input_template.format(statistic.column)
        if statistic.horizon:
            input_expr = f"IF({statistic.horizon.condition}, {input_expr}, NULL)"
        agg_exprs[statistic.name] = agg_template.format(input_expr)
    return agg_exprs


class Rollup:
    """Two-phase aggregation whose partial aggregates can be stored, joined or regrouped.

    Standard deviations combine the within-group and between-group sums of squares, which avoids
    catastrophic cancellation on large, similar values. Columns used by ``nunique`` become
    grouping keys, so each distinct value has its own partial aggregates.
    """

    def __init__(self, statistics: Iterable[Statistic]):
        self._wanted = list(statistics)
        self._membership = {
            _horizon_flag_name(
                statistic.horizon
            ): f"coalesce({statistic.horizon.condition}, false)"
            for statistic in self._wanted
            if statistic.horizon
        }
        nunique_cols = (s.column for s in self._wanted if s.function == "nunique")
        self.cell = [*self._membership, *dict.fromkeys(nunique_cols)]
        self._tallies = {
            f"{statistic.column}_{partial_name}": (
                agg_template.format(statistic.column),
                merge_fn,
            )
            for statistic in self._wanted
            for partial_name, (agg_template, merge_fn) in _PARTIAL_AGGREGATES.items()
            if f"{{{partial_name}}}" in _FINAL_AGGREGATES[statistic.function]
        }

    def tally(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute partial aggregates per key and ``cell`` from a batch or streaming DataFrame."""
        agg_exprs = {name: agg_expr for name, (agg_expr, _) in self._tallies.items()}
        return aggregate_by(
            with_sql_columns(df, self._membership), [*keys, *self.cell], agg_exprs
        )

    def regroup(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge finer-grained partial aggregates into one row per key, ``cell`` and mean."""
        merge_exprs = {
            name: f"{merge_fn}({name})"
            for name, (_, merge_fn) in self._tallies.items()
            if merge_fn
        }
        mean_cols = [name for name in self._tallies if name not in merge_exprs]
        return aggregate_by(partials, [*keys, *self.cell, *mean_cols], merge_exprs)

    def combine(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the final statistics for each key from its partial aggregates.

        A standard deviation sends all of a key's partials to one task, so call ``regroup`` first
        if there are many.
        """
        key_window = f"OVER (PARTITION BY {', '.join(keys)})"
        pooled_means = {
            f"{statistic.name}_pooled": _render_template(
                _POOLED_MEAN, statistic, key_window
            )
            for statistic in self._wanted
            if statistic.function == "std"
        }
        agg_exprs = {
            s.name: _render_template(_FINAL_AGGREGATES[s.function], s)
            for s in self._wanted
        }
        return aggregate_by(with_sql_columns(partials, pooled_means), keys, agg_exprs)

    def before_each(self, partials: DataFrame, key: str, time_col: str) -> DataFrame:
        """Compute expanding-window statistics per key, excluding the current row.

        Expects one partial aggregate per key and time. Does not support std or nunique.
        """
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"OVER (PARTITION BY {key} ORDER BY {time_col} {frame})"
        exprs = {
            s.name: _render_template(_FINAL_AGGREGATES[s.function], s, window)
            for s in self._wanted
        }
        return partials.selectExpr(key, time_col, *alias_expressions(exprs))


def _render_template(template: str, statistic: Statistic, window: str = "") -> str:
    inputs = {
        "value": statistic.column,
        **{name: f"{statistic.column}_{name}" for name in _PARTIAL_AGGREGATES},
    }
    if horizon := statistic.horizon:
        inputs = {
            name: f"IF({_horizon_flag_name(horizon)}, {expr}, NULL)"
            for name, expr in inputs.items()
        }
    return template.format(**inputs, pooled=f"{statistic.name}_pooled", over=window)


def _horizon_flag_name(horizon: Horizon) -> str:
    return f"inside{horizon.suffix}"
