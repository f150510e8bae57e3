"""Credit bureau features: credits held with other lenders and their monthly arrears."""

from pyspark.sql import DataFrame

from creditloom.features.recency import (
    MONTH_WINDOWS,
    PAST_MONTHS_FILTER,
    PAST_YEAR_FILTER,
)
from creditloom.functions.arithmetic import flag, ratio
from creditloom.functions.sql import alias_expressions, inline_rows
from creditloom.operators.frames import with_sql_columns, aggregate_by
from creditloom.operators.horizons import (
    Rollup,
    Statistic,
    build_aggregate_exprs,
    over,
    build_statistics,
)
from creditloom.sources.schemas import CLIENT_KEY, CREDIT_KEY

# Statuses '1' to '5' are months past due. Closed, unknown, on time and anything else map to 0.
SEVERITY_EXPR = "IF(status IN ('1', '2', '3', '4', '5'), int(status), 0)"

_CREDIT_STATISTICS = (
    Statistic("bureau_n_credits", "count", CLIENT_KEY),
    Statistic("bureau_n_active", "sum", "credit_active_bin"),
    *build_statistics("days_credit", "mean", "max", "std", name="bureau_days_credit"),
    *build_statistics("credit_day_overdue", "mean", "max", name="bureau_overdue_days"),
    Statistic("bureau_amt_credit_sum", "sum", "amt_credit_sum"),
    Statistic("bureau_amt_debt_sum", "sum", "amt_credit_sum_debt"),
    Statistic("bureau_amt_overdue_mean", "mean", "amt_credit_max_overdue"),
    Statistic("bureau_debt_ratio_mean", "mean", "debt_credit_ratio"),
    Statistic("bureau_overdue_ratio_mean", "mean", "overdue_debt_ratio"),
    Statistic("bureau_flag_annuity_null_sum", "sum", "flag_amt_annuity_null"),
    Statistic("bureau_flag_overdue_null_sum", "sum", "flag_max_overdue_null"),
)

_ARREARS_ROLLUP = Rollup(
    over(
        MONTH_WINDOWS,
        *build_statistics("severity", "mean", "max", "std", name="bb_status"),
        Statistic("bb_n_records", "count", "severity"),
    )
)
STATUS_AGG_KEY = (CREDIT_KEY, *_ARREARS_ROLLUP.cell)


def with_credit_metrics(bureau: DataFrame) -> DataFrame:
    """Add missing-value flags, an active flag and debt ratios to each bureau credit."""
    return with_sql_columns(
        bureau,
        {
            "flag_amt_annuity_null": flag("amt_annuity IS NULL"),
            "flag_max_overdue_null": flag("amt_credit_max_overdue IS NULL"),
            "credit_active_bin": flag("credit_active = 'Active'"),
            "debt_credit_ratio": ratio("amt_credit_sum_debt", "amt_credit_sum"),
            "overdue_debt_ratio": ratio(
                "amt_credit_max_overdue", "amt_credit_sum_debt"
            ),
        },
    )


def summarise_credits(bureau: DataFrame) -> DataFrame:
    """Compute 15 features per client on the count, age, arrears and debt of bureau credits."""
    summary = aggregate_by(
        with_credit_metrics(bureau),
        [CLIENT_KEY],
        build_aggregate_exprs(_CREDIT_STATISTICS),
    )
    return with_sql_columns(
        summary, {"bureau_active_ratio": ratio("bureau_n_active", "bureau_n_credits")}
    )


def get_credit_owners(bureau: DataFrame) -> DataFrame:
    """Return distinct (credit, client) pairs; a joint credit maps to multiple clients."""
    return bureau.select(CREDIT_KEY, CLIENT_KEY).distinct()


def build_status_history(balances: DataFrame, bureau: DataFrame) -> DataFrame:
    """Return the severity of every past monthly status, with one row per credit owner.

    Every row is kept, so pre-aggregation is not possible. Both join sides use plain shuffles,
    which lets adaptive query execution split partitions skewed by a hot credit key.
    """
    return (
        balances.filter(PAST_MONTHS_FILTER)
        .selectExpr(CREDIT_KEY, "months_balance", f"{SEVERITY_EXPR} AS status_num")
        .join(get_credit_owners(bureau), CREDIT_KEY)
        .select(CLIENT_KEY, CREDIT_KEY, "months_balance", "status_num")
    )


def preaggregate_statuses(balances: DataFrame) -> DataFrame:
    """Pre-aggregate the past year's statuses (batch or streaming) to at most 3 rows per credit."""
    recent_statuses = balances.filter(PAST_YEAR_FILTER).selectExpr(
        "*", f"{SEVERITY_EXPR} AS severity"
    )
    return _ARREARS_ROLLUP.tally(recent_statuses, [CREDIT_KEY])


def aggregate_arrears_by_client(
    partial_aggs: DataFrame, owners: DataFrame
) -> DataFrame:
    """Merge the per-credit partial aggregates from ``preaggregate_statuses`` by client."""
    return _ARREARS_ROLLUP.combine(
        _ARREARS_ROLLUP.regroup(partial_aggs.join(owners, CREDIT_KEY), [CLIENT_KEY]),
        [CLIENT_KEY],
    )


def summarise_arrears(balances: DataFrame, bureau: DataFrame) -> DataFrame:
    """Compute 12 features per client on bureau arrears over the last 3, 6 and 12 months.

    Statuses have no client id. They are pre-aggregated per credit before the join that adds it,
    so the join processes only a few rows per credit regardless of history length or duplicates.
    """
    return aggregate_arrears_by_client(
        preaggregate_statuses(balances), get_credit_owners(bureau)
    )


def get_clients_with_statuses(balances: DataFrame, bureau: DataFrame) -> DataFrame:
    """Return the (credit, client) pairs for credits with at least one past monthly status."""
    reported_credits = balances.filter(PAST_MONTHS_FILTER).select(CREDIT_KEY).distinct()
    return get_credit_owners(bureau).join(reported_credits, CREDIT_KEY, "left_semi")


def compute_roll_rates(balances: DataFrame) -> DataFrame:
    """Compute month-over-month transition rates between severity levels.

    Each status is emitted as both the start of one transition and the end of the previous one.
    Grouping pairs consecutive months in a single pre-aggregated shuffle, with no per-credit sort.
    """
    endpoints_expr = inline_rows(
        [
            {
                "month": "bigint(months_balance)",
                "start": SEVERITY_EXPR,
                "end": "int(NULL)",
            },
            {
                "month": "months_balance - 1L",
                "start": "int(NULL)",
                "end": SEVERITY_EXPR,
            },
        ]
    )
    transitions = aggregate_by(
        balances.filter(PAST_MONTHS_FILTER).selectExpr(CREDIT_KEY, endpoints_expr),
        [CREDIT_KEY, "month"],
        {"from_status": "max(start)", "to_status": "max(`end`)"},
    )
    transition_counts = aggregate_by(
        transitions.filter("from_status IS NOT NULL AND to_status IS NOT NULL"),
        ["from_status", "to_status"],
        {"n_moves": "count(*)"},
    )
    rate_exprs = {"roll_rate": "n_moves / sum(n_moves) OVER (PARTITION BY from_status)"}
    return transition_counts.selectExpr("*", *alias_expressions(rate_exprs))
