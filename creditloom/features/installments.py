"""Installment features. Partial payments are aggregated so each amount due is counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.features.payments import DELAY_EXPR, SHORTFALL_EXPR
from creditloom.functions.arithmetic import flag, non_negative, total
from creditloom.operators.frames import with_sql_columns, aggregate_by, union_all
from creditloom.operators.horizons import (
    Rollup,
    Statistic,
    over,
    lookback_horizons,
    build_statistics,
)
from creditloom.operators.hot_keys import split_hot_keys
from creditloom.sources.schemas import CLIENT_KEY, CONTRACT_KEY

INSTALLMENT_KEY = (CLIENT_KEY, CONTRACT_KEY, "num_instalment_number")
HAS_INSTALLMENT_NUMBER = "num_instalment_number IS NOT NULL"

LIFETIME_FEATURES = [
    Statistic("instalment_count", "count", "num_instalment_number"),
    *build_statistics("num_instalment_version", "nunique"),
    *build_statistics("dpd", "mean", "max", "std"),
    *build_statistics("late_days", "mean", "max", "sum"),
    *build_statistics("early_days", "mean", "max", "std"),
    *build_statistics("underpayment", "mean", "max", "sum"),
    *build_statistics("is_late", "mean", "sum"),
    *build_statistics("is_underpaid", "mean", "sum"),
    *build_statistics("is_missing_payment", "mean", "sum"),
]
WINDOW_FEATURES = over(
    lookback_horizons("days_instalment", (90, 180, 360), "_last_{}d"),
    *build_statistics("dpd", "mean", "max"),
    *build_statistics("late_days", "mean", "max", "sum"),
    *build_statistics("underpayment", "mean", "sum"),
    *build_statistics("is_late", "mean", "sum"),
    *build_statistics("is_underpaid", "mean", "sum"),
)
ALL_FEATURES = (*LIFETIME_FEATURES, *WINDOW_FEATURES)

# Features whose coverage is reported after joining to the applications.
MONITORED_FEATURES = (
    "instalment_count",
    "dpd_mean",
    "dpd_max",
    "late_days_mean_last_90d",
    "underpayment_sum_last_90d",
)


def aggregate_payments_by_installment(
    payments: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Aggregate batch or streaming payments to one row per installment, adding ``extra_aggs``.

    Schedule columns take the first non-null value in export order, regardless of arrival order.
    Payment amounts are summed, and the latest partial payment determines the payment date.
    """

    def first_non_null(col_name: str) -> str:
        return f"min_by({col_name}, IF({col_name} IS NULL, NULL, row_seq))"

    return aggregate_by(
        payments.filter(HAS_INSTALLMENT_NUMBER),
        INSTALLMENT_KEY,
        {
            "num_instalment_version": first_non_null("num_instalment_version"),
            "days_instalment": first_non_null("days_instalment"),
            "days_entry_payment": "max(days_entry_payment)",
            "amt_instalment": first_non_null("amt_instalment"),
            "amt_payment": total("amt_payment"),
            **extra_aggs,
        },
    )


def with_installment_metrics(installments: DataFrame) -> DataFrame:
    """Add payment timing and shortfall metrics. An unpaid installment is underpaid but not late."""
    return with_sql_columns(
        installments,
        {
            "dpd": DELAY_EXPR,
            "late_days": non_negative(DELAY_EXPR),
            "early_days": non_negative(f"-({DELAY_EXPR})"),
            "underpayment": SHORTFALL_EXPR,
            "is_late": flag(f"{DELAY_EXPR} > 0"),
            "is_underpaid": flag("amt_payment < amt_instalment"),
            "is_missing_payment": flag("days_entry_payment IS NULL"),
        },
    )


def summarise_installments(
    installments: DataFrame, features: Sequence[Statistic] = ALL_FEATURES
) -> DataFrame:
    """Compute per-client features: by default, 20 lifetime and 33 over lookback windows.

    Expects the output of ``aggregate_payments_by_installment``. Installments are pre-aggregated
    by schedule version and age before repartitioning by client, so a dealer account with millions
    of contracts is distributed across tasks like any other.
    """
    rollup = Rollup(features)
    partial_aggs = rollup.tally(with_installment_metrics(installments), [CLIENT_KEY])
    return rollup.combine(partial_aggs.repartition(CLIENT_KEY), [CLIENT_KEY])


def installment_features(payments: DataFrame) -> DataFrame:
    """Build all 53 features per client from raw payments.

    Partitioning by installment spreads a small account's rows too thinly for partial aggregation
    to help. They are repartitioned by client up front, and only hot keys are aggregated in stages.
    """
    regular_rows, hot_rows = split_hot_keys(payments, CLIENT_KEY)
    return union_all(
        summarise_installments(aggregate_payments_by_installment(df))
        for df in (regular_rows.repartition(CLIENT_KEY), hot_rows)
    )
