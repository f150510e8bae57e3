"""Ranking metrics that measure how well a score separates defaults from repaid loans.

``risk`` is a SQL expression where higher means riskier; rows where it is null are excluded. The
exact metrics do not bin scores. They aggregate rows to class counts per distinct score and compute
distributed running totals of those counts, for any number of groups at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import total
from creditloom.functions.sql import literal, literals
from creditloom.operators.frames import aggregate_by
from creditloom.operators.ordering import with_running_totals
from creditloom.sources.schemas import LABEL

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96

# Placement values: twice the number of repaid loans ranked below a default at this score, and twice
# the number of defaults ranked above a repaid loan. Ties count half, so doubling keeps integers.
_DEFAULT_PLACEMENT = "(2 * repaid_before + repaid)"
_REPAID_PLACEMENT = "(2 * (defaults_total - defaults_before) - defaults)"
_AUC = f"try_divide(sum(double(defaults) * {_DEFAULT_PLACEMENT}), 2D * sum(defaults) * sum(repaid))"
_BANDED_AUC = "try_divide(sum(wins + 2D * defaults * repaid_before), 2D * sum(defaults) * sum(repaid))"


def _class_counts(scored: DataFrame, risk: str, group_cols: Sequence[str]) -> DataFrame:
    return aggregate_by(
        scored.selectExpr(*group_cols, f"{risk} AS risk", LABEL).filter(
            "risk IS NOT NULL"
        ),
        [*group_cols, "risk"],
        {"defaults": f"count_if({LABEL} = 1)", "repaid": f"count_if({LABEL} = 0)"},
    )


def _cumulative_class_counts(
    scored: DataFrame, risk: str, group_cols: Sequence[str]
) -> DataFrame:
    counts = _class_counts(scored, risk, group_cols)
    return with_running_totals(
        counts, group_cols, "risk", ["defaults", "repaid"]
    ).selectExpr(
        "*",
        "defaults_total - defaults_before AS tp",
        "repaid_total - repaid_before AS fp",
    )


def _aggregate_score_bands(
    scored: DataFrame, risk: str, group_cols: Sequence[str], width: float
) -> DataFrame:
    """Compute class counts, doubled within-band ``wins`` and repaid loans below, per score band."""

    def repaid_before_expr(keys: Sequence[str], order_col: str) -> str:
        partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
        running_total = f"sum(repaid) OVER ({partition_by} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
        return f"{running_total} - repaid AS repaid_before"

    band_keys = [*group_cols, "_band"]
    counts = _class_counts(scored, risk, group_cols)
    banded = counts.selectExpr("*", f"floor(risk / {literal(width)}) AS _band")
    band_totals = aggregate_by(
        banded.selectExpr("*", repaid_before_expr(band_keys, "risk")),
        band_keys,
        {
            "wins": f"sum(double(defaults) * {_DEFAULT_PLACEMENT})",
            "defaults": "sum(defaults)",
            "repaid": "sum(repaid)",
        },
    )
    return band_totals.selectExpr("*", repaid_before_expr(group_cols, "_band"))


def roc_auc(
    scored: DataFrame,
    risk: str,
    group_cols: Sequence[str] = (),
    band_width: float | None = None,
) -> DataFrame:
    """Compute ``n_defaults``, ``n_repaid`` and the exact ``auc``.

    Ties count half, and the AUC is null if either class is absent.

    If the score range is known, pass a ``band_width`` that splits it into roughly a thousand
    bands. These are ranked in parallel, giving the same AUC without a sampled range partitioning.
    """
    if band_width is None:
        ranked = _cumulative_class_counts(scored, risk, group_cols)
        auc = _AUC
    else:
        ranked = _aggregate_score_bands(scored, risk, group_cols, band_width)
        auc = _BANDED_AUC
    return aggregate_by(
        ranked,
        group_cols,
        {"n_defaults": total("defaults"), "n_repaid": total("repaid"), "auc": auc},
    )


def ranking_metrics(
    scored: DataFrame, risk: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_defaults``, ``auc`` and non-interpolated ``average_precision``."""
    return aggregate_by(
        _cumulative_class_counts(scored, risk, group_cols),
        group_cols,
        {
            "n_rows": total("defaults + repaid"),
            "n_defaults": total("defaults"),
            "auc": _AUC,
            "average_precision": "try_divide(sum(defaults * (tp / (tp + fp))), sum(defaults))",
        },
    )


def roc_pr_points(
    scored: DataFrame, risk: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a ROC and PR curve point per distinct ``risk``, rejecting rows at or above it."""
    return _cumulative_class_counts(scored, risk, group_cols).selectExpr(
        *group_cols,
        "risk",
        "tp",
        "fp",
        "try_divide(tp, defaults_total) AS recall",
        "try_divide(fp, repaid_total) AS false_positive_rate",
        "tp / (tp + fp) AS precision",
    )


def auc_interval(
    scored: DataFrame, risk: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc``, ``std_error`` and a 95% confidence interval (DeLong, Biometrics, 1988).

    No resampling is needed: the variance is derived from each row's placement value in the other
    class. Placements are summed as exact decimals, so results are reproducible across runs.
    """

    def variance_expr(class_col: str, placement: str, other_class_col: str) -> str:
        weight = f"CAST({class_col} AS DECIMAL(38, 0))"
        mean = f"try_divide(double(sum({weight} * {placement})), sum({class_col}))"
        mean_square = f"try_divide(double(sum({weight} * {placement} * {placement})), sum({class_col}))"
        denominator = (
            f"pow(2 * sum({other_class_col}), 2) * greatest(sum({class_col}) - 1, 1)"
        )
        return f"try_divide(greatest({mean_square} - pow({mean}, 2), 0), {denominator})"

    default_variance = variance_expr("defaults", _DEFAULT_PLACEMENT, "repaid")
    repaid_variance = variance_expr("repaid", _REPAID_PLACEMENT, "defaults")
    estimates = aggregate_by(
        _cumulative_class_counts(scored, risk, group_cols),
        group_cols,
        {"auc": _AUC, "std_error": f"sqrt({default_variance} + {repaid_variance})"},
    )
    return estimates.selectExpr(
        "*",
        f"IF(auc IS NULL, NULL, greatest(auc - {Z_95}D * std_error, 0)) AS ci_low",
        f"IF(auc IS NULL, NULL, least(auc + {Z_95}D * std_error, 1)) AS ci_high",
    )


def approximate_auc(
    scored: DataFrame, risk: str, group_cols: Sequence[str], n_points: int = 500
) -> DataFrame:
    """Compute ``auc_estimate`` for many groups in one pass, shuffling only quantile sketches.

    Each class is approximated by ``n_points`` evenly spaced quantiles. Its CDF error is at most
    ``0.75 / n_points``, including sketch error, so the AUC error is at most ``1.5 / n_points``
    regardless of ties and outliers.
    """
    percentiles = literals((index + 0.5) / n_points for index in range(n_points))
    sketches = aggregate_by(
        scored.selectExpr(*group_cols, f"{risk} AS risk", LABEL).filter(
            "risk IS NOT NULL"
        ),
        [*group_cols, LABEL],
        {
            "n": "count(*)",
            "points": f"percentile_approx(risk, array({percentiles}), {4 * n_points})",
        },
    )
    quantile_counts = aggregate_by(
        sketches.selectExpr(*group_cols, LABEL, "n", "explode(points) AS risk"),
        [*group_cols, "risk"],
        {
            "defaults": f"count_if({LABEL} = 1)",
            "repaid": f"count_if({LABEL} = 0)",
            "n_defaults": f"max(IF({LABEL} = 1, n, 0))",
            "n_repaid": f"max(IF({LABEL} = 0, n, 0))",
        },
    )
    running_total = (
        f"sum(repaid) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY risk)"
    )
    return aggregate_by(
        quantile_counts.selectExpr("*", f"{running_total} - repaid AS repaid_before"),
        group_cols,
        {
            "n_defaults": "max(n_defaults)",
            "n_repaid": "max(n_repaid)",
            "auc_estimate": _AUC,
        },
    )
