"""Features from previous applications with this lender and the resulting contracts."""

from pyspark.sql import DataFrame

from creditloom.features.payments import DELAY_EXPR
from creditloom.functions.arithmetic import flag, ratio
from creditloom.operators.frames import with_sql_columns, aggregate_by
from creditloom.operators.horizons import (
    Rollup,
    Statistic,
    build_aggregate_exprs,
    build_statistics,
)
from creditloom.sources.schemas import CLIENT_KEY, CONTRACT_KEY

# Maps each outcome used in features to its exact name_contract_status value.
_OUTCOMES = {"approved": "Approved", "refused": "Refused", "canceled": "Canceled"}

_STATISTICS = (
    Statistic("prev_n_apps", "count", CLIENT_KEY),
    *(Statistic(f"prev_n_{name}", "sum", f"is_{name}") for name in _OUTCOMES),
    *build_statistics("amt_credit", "mean", "max", name="prev_amt_credit"),
    Statistic("prev_amt_annuity_mean", "mean", "amt_annuity"),
    Statistic("prev_credit_app_ratio", "mean", "credit_app_ratio"),
    Statistic("prev_days_decision_mean", "mean", "days_decision"),
    Statistic("prev_flag_down_null_sum", "sum", "flag_down_null"),
)
_RATES = {
    "prev_approval_rate": ratio("prev_n_approved", "prev_n_apps"),
    "prev_refusal_rate": ratio("prev_n_refused", "prev_n_apps"),
}


def with_outcome_metrics(previous: DataFrame) -> DataFrame:
    """Add outcome flags, a missing down payment flag and the offered-to-requested credit ratio."""
    return with_sql_columns(
        previous,
        {
            "flag_down_null": flag("amt_down_payment IS NULL"),
            "credit_app_ratio": ratio("amt_credit", "amt_application"),
            **{
                f"is_{name}": flag(f"name_contract_status = '{status}'")
                for name, status in _OUTCOMES.items()
            },
        },
    )


def summarise_previous(previous: DataFrame) -> DataFrame:
    """Compute 12 features per client on the outcomes and amounts of previous applications."""
    summary = aggregate_by(
        with_outcome_metrics(previous), [CLIENT_KEY], build_aggregate_exprs(_STATISTICS)
    )
    return with_sql_columns(summary, _RATES)


def summarise_previous_by_day(previous: DataFrame) -> DataFrame:
    """Like ``summarise_previous``, per client and ``days_decision``, using only earlier days."""
    rollup = Rollup(_STATISTICS)
    day_col = "days_decision"
    dated_applications = with_outcome_metrics(previous.filter(f"{day_col} IS NOT NULL"))
    summary = rollup.before_each(
        rollup.tally(dated_applications, [CLIENT_KEY, day_col]), CLIENT_KEY, day_col
    )
    relative_day_exprs = {
        "prev_days_decision_mean": f"prev_days_decision_mean - {day_col}"
    }
    return with_sql_columns(summary, {**relative_day_exprs, **_RATES})


def build_contract_rollup(
    previous: DataFrame, payments: DataFrame, loans: DataFrame, cards: DataFrame
) -> DataFrame:
    """Aggregate payments and monthly snapshots to one row per previous contract.

    Each input is reduced to one row per contract first to avoid join fan-out and skew.
    """
    contracts = previous.select(
        CONTRACT_KEY, CLIENT_KEY, "name_contract_status", "amt_credit"
    ).distinct()
    payment_summary = aggregate_by(
        payments,
        [CONTRACT_KEY],
        {
            "n_payments": "count(*)",
            "amt_paid": "sum(amt_payment)",
            "delay_max": f"max({DELAY_EXPR})",
        },
    )
    common_cols = (CONTRACT_KEY, "months_balance", "sk_dpd")
    snapshots = loans.select(*common_cols).unionByName(
        cards.selectExpr(*common_cols, "amt_balance", "row_seq AS card_seq"),
        allowMissingColumns=True,
    )
    monthly_snapshots = aggregate_by(
        snapshots,
        [CONTRACT_KEY, "months_balance"],
        {
            "dpd": "max(sk_dpd)",
            "card_balance": "min_by(amt_balance, card_seq)",
            "has_card": "count(card_seq) > 0",
        },
    )
    snapshot_summary = aggregate_by(
        monthly_snapshots,
        [CONTRACT_KEY],
        {
            "n_months": "count(*)",
            "dpd_max": "max(dpd)",
            "last_card_balance": "max_by(card_balance, IF(has_card, months_balance, NULL))",
        },
    )
    joined = contracts.join(payment_summary, CONTRACT_KEY, "left").join(
        snapshot_summary, CONTRACT_KEY, "left"
    )
    return joined.fillna(0, ["n_payments", "amt_paid", "n_months"])
