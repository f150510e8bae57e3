"""Features from monthly POS/cash loan and credit card snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.features.recency import (
    MONTH_WINDOWS,
    PAST_MONTHS_FILTER,
    PAST_YEAR_FILTER,
    get_latest_rows,
    summarise_recent_rows,
)
from creditloom.functions.arithmetic import flag, ratio
from creditloom.operators.frames import with_sql_columns, aggregate_by, union_all
from creditloom.operators.horizons import (
    Rollup,
    Statistic,
    names,
    over,
    build_statistics,
)
from creditloom.operators.joins import SALT, salt_expr
from creditloom.sources.schemas import CLIENT_KEY, CONTRACT_KEY
from creditloom.sources.scratch import cut_lineage

# Snapshot columns used by the summaries, besides the client key, month and source row order.
LOAN_VALUE_COLUMNS = ("sk_dpd", "sk_dpd_def")
CARD_VALUE_COLUMNS = (
    *("amt_balance", "amt_credit_limit_actual"),
    *("amt_payment_current", "amt_inst_min_regularity", "sk_dpd"),
)

_LOAN_STATISTICS = (
    *build_statistics("sk_dpd", "mean", "max", "sum", name="pos_dpd"),
    Statistic("pos_dpd_def_mean", "mean", "sk_dpd_def"),
    Statistic("pos_n", "count", "recency"),
)
_CARD_STATISTICS = (
    *build_statistics("utilization", "mean", "max", "std", name="cc_utilization"),
    *build_statistics("sk_dpd", "mean", "max", name="cc_dpd"),
    Statistic("cc_pay_ratio_mean", "mean", "payment_ratio"),
    Statistic("cc_pay_null_sum", "sum", "flag_pay_null"),
)
_CARD_COUNT = Statistic("n_cards", "nunique", CONTRACT_KEY)
_CARD_MONTH_STATISTICS = (
    Statistic("utilization_mean", "mean", "utilization"),
    Statistic("dpd_max", "max", "sk_dpd"),
    Statistic("atm_amount_sum", "sum", "amt_drawings_atm_current"),
    Statistic("atm_count_sum", "sum", "cnt_drawings_atm_current"),
)


def summarise_loans(loans: DataFrame, keys: Sequence[str] = (CLIENT_KEY,)) -> DataFrame:
    """Compute 16 days-past-due features per client from the latest 3, 6 and 12 loan snapshots."""
    latest_df = get_latest_rows(loans, "months_balance", keys)
    return summarise_recent_rows(latest_df, _LOAN_STATISTICS, "pos_dpd", keys)


def with_card_metrics(cards: DataFrame) -> DataFrame:
    """Add credit utilization, a null-payment flag and the ratio of payment to minimum due."""
    return with_sql_columns(
        cards,
        {
            "utilization": ratio("amt_balance", "amt_credit_limit_actual"),
            "flag_pay_null": flag("amt_payment_current IS NULL"),
            "payment_ratio": ratio("amt_payment_current", "amt_inst_min_regularity"),
        },
    )


def summarise_cards(cards: DataFrame, keys: Sequence[str] = (CLIENT_KEY,)) -> DataFrame:
    """Compute 22 card utilization, arrears and repayment features from each client's latest snapshots."""
    latest_df = with_card_metrics(get_latest_rows(cards, "months_balance", keys))
    return summarise_recent_rows(latest_df, _CARD_STATISTICS, "cc_utilization", keys)


def summarise_card_months(cards: DataFrame) -> DataFrame:
    """Aggregate card usage and ATM withdrawals per client over the last 3, 6 and 12 calendar months."""
    rollup = Rollup(over(MONTH_WINDOWS, _CARD_COUNT, *_CARD_MONTH_STATISTICS))
    partial_aggs = rollup.tally(
        with_card_metrics(cards.filter(PAST_YEAR_FILTER)), [CLIENT_KEY]
    )
    zero_to_null = {
        name: f"nullif({name}, 0)" for name in names(over(MONTH_WINDOWS, _CARD_COUNT))
    }
    return with_sql_columns(rollup.combine(partial_aggs, [CLIENT_KEY]), zero_to_null)


def find_past_due_spells(loans: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each period of consecutive months in which a client was past due on any contract.

    The window runs over deduplicated months instead of raw rows. Salting by contract avoids skew
    when joining the months back to the contracts for clients with many contracts.
    """
    snapshots_df = union_all(
        df.select(CLIENT_KEY, CONTRACT_KEY, "months_balance", "sk_dpd")
        for df in (loans, cards)
    )
    past_due_df = snapshots_df.filter(
        f"{PAST_MONTHS_FILTER} AND sk_dpd > 0"
    ).selectExpr("*", salt_expr([CONTRACT_KEY]))
    month_keys = [CLIENT_KEY, "months_balance", SALT]
    max_dpd_df = cut_lineage(
        aggregate_by(past_due_df, [*month_keys, CONTRACT_KEY], {"dpd": "max(sk_dpd)"})
    )

    # Gaps and islands: month minus dense rank is constant across consecutive months.
    rank_expr = f"dense_rank() OVER (PARTITION BY {CLIENT_KEY} ORDER BY months_balance)"
    spells_df = max_dpd_df.select(*month_keys).distinct()
    spells_df = spells_df.selectExpr(
        "*", f"bigint(months_balance) - {rank_expr} AS spell"
    )
    return aggregate_by(
        max_dpd_df.join(spells_df, month_keys),
        [CLIENT_KEY, "spell"],
        {
            "first_month": "min(months_balance)",
            "last_month": "max(months_balance)",
            "n_months": "max(months_balance) - min(months_balance) + 1",
            "dpd_max": "max(dpd)",
            "n_contracts": f"count(DISTINCT {CONTRACT_KEY})",
        },
    ).drop("spell")
