"""Features from raw payment rows, where each partial payment counts separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.features.recency import get_latest_rows, summarise_recent_rows
from creditloom.functions.arithmetic import flag, non_negative, ratio
from creditloom.functions.sql import literals
from creditloom.operators.frames import with_sql_columns, aggregate_by
from creditloom.operators.horizons import Statistic, build_statistics
from creditloom.sources.schemas import CLIENT_KEY

DELAY_EXPR = "days_entry_payment - days_instalment"
SHORTFALL_EXPR = non_negative("amt_instalment - amt_payment")
VERY_LATE_DAYS = 30

MONTHLY_CUTOFFS = tuple(range(0, -360, -30))

# Columns that summarise_payments needs in addition to the client key, due day and row_seq.
PAYMENT_VALUE_COLUMNS = ("days_entry_payment", "amt_instalment", "amt_payment")

_STATISTICS = (
    *build_statistics("delay_days", "mean", "max", "std", name="inst_delay"),
    *build_statistics("payment_ratio", "mean", "min", "std", name="inst_pay_ratio"),
    Statistic("inst_is_late_sum", "sum", "is_late"),
    Statistic("inst_is_very_late_sum", "sum", "is_very_late"),
    Statistic("inst_underpaid_sum", "sum", "amt_underpaid"),
    Statistic("inst_n", "count", "amt_instalment"),
)


def with_payment_metrics(payments: DataFrame) -> DataFrame:
    """Add delay, payment ratio and shortfall metrics. Unpaid rows are not flagged as late."""
    return with_sql_columns(
        payments,
        {
            "delay_days": DELAY_EXPR,
            "payment_ratio": ratio("amt_payment", "amt_instalment"),
            "amt_underpaid": SHORTFALL_EXPR,
            "is_late": flag(f"{DELAY_EXPR} > 0"),
            "is_very_late": flag(f"{DELAY_EXPR} > {VERY_LATE_DAYS}"),
            "flag_pay_null": flag("amt_payment IS NULL"),
        },
    )


def get_latest_payments(
    payments: DataFrame, keys: Sequence[str] = (CLIENT_KEY,)
) -> DataFrame:
    """Return each client's latest twelve payments by due date, with payment metrics."""
    return with_payment_metrics(get_latest_rows(payments, "days_instalment", keys))


def summarise_payments(
    payments: DataFrame, keys: Sequence[str] = (CLIENT_KEY,)
) -> DataFrame:
    """Compute 31 features per client on the latest 3, 6 and 12 payments and their delay trend."""
    return summarise_recent_rows(
        get_latest_payments(payments, keys), _STATISTICS, "inst_delay", keys
    )


def compute_lateness_at_cutoffs(
    payments: DataFrame, cutoffs: Sequence[int] = MONTHLY_CUTOFFS, window_days: int = 90
) -> DataFrame:
    """Compute point-in-time lateness metrics per client over the window before each cutoff day.

    Payments made on or after the cutoff count as still open, which prevents data leakage.
    """
    paid_before_cutoff = "days_entry_payment < cutoff_day"
    payments_in_window = (
        payments.filter(
            f"days_instalment BETWEEN {min(cutoffs) - window_days} AND {max(cutoffs)}"
        )
        .selectExpr("*", f"explode(array({literals(cutoffs)})) AS cutoff_day")
        .filter(
            f"days_instalment >= cutoff_day - {window_days} AND days_instalment < cutoff_day"
        )
    )
    return aggregate_by(
        payments_in_window,
        [CLIENT_KEY, "cutoff_day"],
        {
            "n_due": "count(*)",
            "n_open": f"count(*) - count_if({paid_before_cutoff})",
            "n_late": f"count_if({paid_before_cutoff} AND {DELAY_EXPR} > 0)",
            "delay_mean": f"avg(IF({paid_before_cutoff}, {DELAY_EXPR}, NULL))",
        },
    )
