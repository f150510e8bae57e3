"""Boundary tests for cost curve thresholds and credit decisions."""

import numpy as np
import pytest

from creditloom.operators.costs import CostAssumptions, cost_curve, select_min_loss
from creditloom.operators.decisions import decision, decision_mix
from creditloom.operators.frames import create_local_df
from tests.support import index_by_key

LOAN_SCHEMA = "target int, risk double, amt_credit double, amt_annuity double"
FOUR_LOANS = [
    (0, 0.1, 1e3, 10.0),
    (0, 0.4, 1e3, 10.0),
    (1, 0.4, 1e3, 10.0),
    (1, 0.8, 2e3, 10.0),
]


def test_min_loss_breaks_ties_by_lowest_threshold(spark):
    curve_df = cost_curve(create_local_df(spark, FOUR_LOANS, LOAN_SCHEMA), "risk")
    losses = [row.prejuizo_total for row in curve_df.orderBy("grid_index").collect()]
    assert list(dict.fromkeys(losses)) == [480, 240, 800, 2400]
    assert select_min_loss(curve_df).first().grid_index == 28


def test_cost_curve_counts_risk_equal_to_threshold_as_rejected(spark):
    grid = np.linspace(0.01, 0.99, 300)
    risks = np.concatenate(
        [grid, np.nextafter(grid, 0), np.nextafter(grid, 1), [-5, 0, 1, 1e300]]
    )
    loans_df = create_local_df(
        spark, ((1, risk, 1.0, 1.0) for risk in risks.tolist()), LOAN_SCHEMA
    )
    curve = index_by_key(cost_curve(loans_df, "risk"), "grid_index")
    assert [curve[index]["threshold"] for index in range(300)] == grid.tolist()
    assert [curve[index]["tp"] for index in range(300)] == [
        (risks >= t).sum() for t in grid
    ]


@pytest.mark.parametrize(("void_unpriced", "best_loss"), [(False, 240), (True, 800)])
def test_unpriced_misclassification_costs_zero_or_excludes_threshold(
    spark, void_unpriced, best_loss
):
    loans_df = create_local_df(
        spark, [*FOUR_LOANS, (0, 0.5, 1e3, None), (1, None, 9e9, 1.0)], LOAN_SCHEMA
    )
    curve_df = cost_curve(
        loans_df, "risk", CostAssumptions(void_unpriced=void_unpriced)
    )
    assert select_min_loss(curve_df).first().prejuizo_total == best_loss


def test_decision_blocks_only_risk_above_threshold(spark):
    expected = {
        0.39: "APROVAR",
        0.4: "REVISAR",
        0.5: "REVISAR",
        0.51: "BLOQUEAR",
        None: "REVISAR",
    }
    risks_df = create_local_df(spark, ((risk,) for risk in expected), "risk double")
    assert (
        dict(risks_df.selectExpr("risk", decision("risk", 0.5)).collect()) == expected
    )


def test_decision_mix_includes_zero_count_decisions(spark):
    rows = [(1, "APROVAR"), (1, "APROVAR"), (2, "BLOQUEAR")]
    mix_df = decision_mix(
        create_local_df(spark, rows, "file int, decision string"), ["file"]
    )
    percentages = {
        key: row["pct"] for key, row in index_by_key(mix_df, "file", "decision").items()
    }
    assert len(percentages) == 6
    assert (
        percentages[1, "APROVAR"],
        percentages[1, "REVISAR"],
        percentages[2, "BLOQUEAR"],
    ) == (100, 0, 100)
