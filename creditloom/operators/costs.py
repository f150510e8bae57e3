"""Cost curves over decision thresholds and selection of the minimum-loss threshold.

The input has ``target``, ``amt_annuity``, ``amt_credit`` and a risk score from 0 to 1; rows with
a null risk are excluded. A row is rejected when its risk is at or above the threshold. A single
pass buckets rows by the lowest threshold that accepts them. Each threshold is then evaluated as a
cumulative sum over at most one bucket per grid point, regardless of the row count.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import total
from creditloom.functions.sql import alias_expressions, inline_rows, literal, literals
from creditloom.operators.frames import with_sql_columns, aggregate_by
from creditloom.operators.ordering import first_row_per_key
from creditloom.sources.schemas import LABEL
from creditloom.sources.scratch import cut_lineage

# Avoids division by zero in precision, recall and F1 when no rows are rejected.
METRIC_EPSILON = 1e-9

_MIN_LOSS_ORDER = "prejuizo_total NULLS LAST, grid_index"

# Name: (aggregate expression, column for the accepted total, column for the rejected total).
_OUTCOME_AGGREGATES = {
    "repaid": (f"count_if({LABEL} = 0)", "tn", "fp"),
    "defaults": (f"count_if({LABEL} = 1)", "fn", "tp"),
    "annuity": (
        total(f"IF({LABEL} = 0, double(amt_annuity), NULL)"),
        "annuity_tn",
        "annuity_fp",
    ),
    "credit": (
        total(f"IF({LABEL} = 1, double(amt_credit), NULL)"),
        "credit_fn",
        "credit_tp",
    ),
    "no_annuity": (
        f"count_if({LABEL} = 0 AND amt_annuity IS NULL)",
        "unpriced_tn",
        "unpriced_fp",
    ),
    "no_credit": (
        f"count_if({LABEL} = 1 AND amt_credit IS NULL)",
        "unpriced_fn",
        "unpriced_tp",
    ),
}


@dataclass(frozen=True)
class CostAssumptions:
    """Misclassification cost parameters.

    Rejecting a good client forgoes ``term_months`` monthly payments. Accepting a default loses
    the credit amount times ``1 - recovery_rate``. A misclassified row with a null amount costs
    nothing, unless ``void_unpriced`` is set, which nulls that threshold's loss and rules it out.
    """

    recovery_rate: float = 0.2
    term_months: int = 24
    void_unpriced: bool = False


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced thresholds, including both endpoints."""

    low: float = 0.01
    high: float = 0.99
    size: int = 300

    @property
    def step(self) -> float:
        return (self.high - self.low) / (self.size - 1)

    def threshold(self, index_expr: str) -> str:
        return f"({literal(self.low)} + {index_expr} * {literal(self.step)})"

    def first_accepting(self, risk_expr: str) -> str:
        """Return SQL for the index of the lowest threshold above the risk, or ``size`` if none."""
        position_expr = (
            f"rint(({risk_expr} - {literal(self.low)}) / {literal(self.step)})"
        )
        nearest_index_expr = (
            f"int(least(greatest({position_expr}, 0), {self.size - 1}))"
        )
        return f"{nearest_index_expr} + int({risk_expr} >= {self.threshold(nearest_index_expr)})"


DEFAULT_COSTS = CostAssumptions()
DEFAULT_GRID = ThresholdGrid()


def cost_curve(
    scored_df: DataFrame,
    risk_expr: str,
    costs: CostAssumptions = DEFAULT_COSTS,
    grid: ThresholdGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return confusion counts, FP, FN and total costs, precision, recall and F1 per threshold."""
    epsilon = literal(METRIC_EPSILON)
    metric_exprs = {
        "precision": f"tp / (tp + fp + {epsilon})",
        "recall": f"tp / (tp + fn + {epsilon})",
    }
    return with_sql_columns(
        _with_costs(_sweep_all_thresholds(scored_df, risk_expr, grid), costs),
        metric_exprs,
    ).selectExpr(
        *("grid_index", "threshold", "tn", "fp", "fn", "tp"),
        *("custo_fp", "custo_fn", "prejuizo_total", "precision", "recall"),
        f"2 * precision * recall / (precision + recall + {epsilon}) AS f1",
        "n_unpriced",
    )


def select_min_loss(curve_df: DataFrame) -> DataFrame:
    """Return the minimum-loss row of a cost curve, breaking ties by lowest threshold."""
    return curve_df.orderBy(
        curve_df["prejuizo_total"].asc_nulls_last(), "grid_index"
    ).limit(1)


def outcomes_at_optimum(
    scored_df: DataFrame,
    risk_expr: str,
    costs: CostAssumptions = DEFAULT_COSTS,
    grid: ThresholdGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return the confusion matrix at the optimal threshold, with amounts earned, lost or saved."""
    confusion_cells = (
        (0, 0, "TN", f"{costs.term_months} * annuity_tn"),
        (0, 1, "FP", "custo_fp"),
        (1, 0, "FN", "custo_fn"),
        (1, 1, "TP", "credit_tp"),
    )
    outcomes_expr = inline_rows(
        {
            LABEL: str(actual),
            "predicted": str(predicted),
            "outcome": literal(outcome),
            "n_rows": outcome.lower(),
            "amount": amount_expr,
        }
        for actual, predicted, outcome, amount_expr in confusion_cells
    )
    optimum_df = select_min_loss(
        _with_costs(_sweep_all_thresholds(scored_df, risk_expr, grid), costs)
    )
    return optimum_df.selectExpr(outcomes_expr, "threshold")


def assumption_sensitivity(
    scored_df: DataFrame,
    risk_expr: str,
    recovery_pcts: Sequence[int],
    loan_terms: Sequence[int],
    grid: ThresholdGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return the optimal threshold and its saving over approving all, per recovery rate and term."""
    scenarios_expr = inline_rows(
        {"recovery_pct": str(pct), "term_months": str(term)}
        for pct in recovery_pcts
        for term in loan_terms
    )
    loss_given_default_expr = "(1 - recovery_pct / 100)"
    losses_df = (
        _sweep_all_thresholds(scored_df, risk_expr, grid)
        .selectExpr("*", scenarios_expr)
        .selectExpr(
            *("recovery_pct", "term_months", "grid_index", "threshold"),
            f"term_months * annuity_fp + {loss_given_default_expr} * credit_fn AS prejuizo_total",
            f"{loss_given_default_expr} * (credit_fn + credit_tp) AS approve_all_loss",
        )
    )
    optimum_df = first_row_per_key(
        losses_df, ["recovery_pct", "term_months"], _MIN_LOSS_ORDER
    )
    return optimum_df.selectExpr("*", "approve_all_loss - prejuizo_total AS saving")


def thresholds_by_segment(
    scored_df: DataFrame,
    risk_expr: str,
    segment_expr: str,
    costs: CostAssumptions = DEFAULT_COSTS,
    grid: ThresholdGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return each segment's optimal threshold and its loss at the global optimum.

    Costs are computed only where a segment's loss changes, so many small segments stay cheap.
    """
    buckets_df = cut_lineage(
        _aggregate_by_grid_index(scored_df, risk_expr, segment_expr, grid)
    )
    global_sweep_df = _sweep_thresholds(
        _merge_partial_aggregates(with_sql_columns(buckets_df, {"segment": "''"})),
        _global_segment(scored_df),
        [0],
        grid,
    )
    global_best_index = (
        select_min_loss(_with_costs(global_sweep_df, costs)).first().grid_index
    )

    segment_sweep_df = _sweep_thresholds(
        buckets_df, buckets_df.select("segment"), [0, global_best_index], grid
    )
    loss_sort_key = "struct(prejuizo_total IS NULL, prejuizo_total, grid_index)"
    optimum_cols = ("grid_index", "threshold", "prejuizo_total")
    return aggregate_by(
        _with_costs(segment_sweep_df, costs),
        ["segment"],
        {
            "n_rows": "max(tn + fp + fn + tp)",
            **{name: f"min_by({name}, {loss_sort_key})" for name in optimum_cols},
            "loss_at_overall": f"max(IF(grid_index = {global_best_index}, prejuizo_total, NULL))",
        },
    )


def _aggregate_by_grid_index(
    scored_df: DataFrame, risk_expr: str, segment_expr: str, grid: ThresholdGrid
) -> DataFrame:
    indexed_df = scored_df.filter(f"({risk_expr}) IS NOT NULL").selectExpr(
        f"{segment_expr} AS segment",
        f"{grid.first_accepting(f'({risk_expr})')} AS grid_index",
        *(LABEL, "amt_annuity", "amt_credit"),
    )
    return aggregate_by(
        indexed_df,
        ["segment", "grid_index"],
        {name: spec[0] for name, spec in _OUTCOME_AGGREGATES.items()},
    )


def _merge_partial_aggregates(buckets_df: DataFrame) -> DataFrame:
    return aggregate_by(
        buckets_df,
        ["segment", "grid_index"],
        {name: total(name) for name in _OUTCOME_AGGREGATES},
    )


def _sweep_thresholds(
    buckets_df: DataFrame,
    segments_df: DataFrame,
    extra_indices: Iterable[int],
    grid: ThresholdGrid,
) -> DataFrame:
    """Compute accepted and rejected totals per segment at each bucket and at ``extra_indices``.

    Totals for thresholds that reject the same rows differ only by added zeros, so they tie exactly.
    """
    extra_points_df = segments_df.selectExpr(
        "segment", f"explode(array({literals(extra_indices)})) AS grid_index"
    )
    merged_df = _merge_partial_aggregates(
        buckets_df.unionByName(extra_points_df, allowMissingColumns=True).repartition(
            "segment"
        )
    )
    asc_window = "PARTITION BY segment ORDER BY grid_index"
    desc_window = f"{asc_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    column_exprs = {"threshold": grid.threshold("grid_index")}
    for name, (_, accepted_col, rejected_col) in _OUTCOME_AGGREGATES.items():
        column_exprs[accepted_col] = f"sum({name}) OVER ({asc_window})"
        column_exprs[rejected_col] = f"coalesce(sum({name}) OVER ({desc_window}), 0)"
    sweep_df = merged_df.selectExpr(
        "segment", "grid_index", *alias_expressions(column_exprs)
    )
    return sweep_df.filter(f"grid_index < {grid.size}")


def _global_segment(scored_df: DataFrame) -> DataFrame:
    return scored_df.sparkSession.sql("SELECT '' AS segment")


def _sweep_all_thresholds(
    scored_df: DataFrame, risk_expr: str, grid: ThresholdGrid
) -> DataFrame:
    return _sweep_thresholds(
        _aggregate_by_grid_index(scored_df, risk_expr, "''", grid),
        _global_segment(scored_df),
        range(grid.size),
        grid,
    )


def _with_costs(sweep_df: DataFrame, costs: CostAssumptions) -> DataFrame:
    costs_df = sweep_df.selectExpr(
        "*",
        f"{costs.term_months} * annuity_fp AS custo_fp",
        f"{literal(1.0 - costs.recovery_rate)} * credit_fn AS custo_fn",
        "unpriced_fp + unpriced_fn AS n_unpriced",
    )
    valid_loss_condition = "n_unpriced = 0" if costs.void_unpriced else "true"
    return costs_df.selectExpr(
        "*", f"IF({valid_loss_condition}, custo_fp + custo_fn, NULL) AS prejuizo_total"
    )
