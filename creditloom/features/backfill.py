"""Point-in-time contract history features for each previous application.

Joining every application to its client's full history would scale quadratically with account
size. Instead, each client's history is sorted once by availability time, and each application
selects only the twelve rows preceding its position in that timeline.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.features.contracts import summarise_previous_by_day
from creditloom.features.payments import PAYMENT_VALUE_COLUMNS, summarise_payments
from creditloom.features.recency import WINDOW_SIZES
from creditloom.features.snapshots import (
    CARD_VALUE_COLUMNS,
    LOAN_VALUE_COLUMNS,
    summarise_cards,
    summarise_loans,
)
from creditloom.operators.frames import with_sql_columns, aggregate_by
from creditloom.operators.hot_keys import split_hot_keys
from creditloom.operators.joins import look_up
from creditloom.operators.ordering import top_n_per_key
from creditloom.sources.schemas import CLIENT_KEY, CONTRACT_KEY
from creditloom.sources.scratch import cut_lineage

BACKFILLED_SUMMARIES = ("prev_agg", "inst_agg", "pos_agg", "cc_agg")

_DECISION_DAY = "days_decision"
_AS_OF_KEY = f"struct({CLIENT_KEY}, {_DECISION_DAY})"

# First full day on which a row is available: after its due date, or after its month ends.
_AVAILABLE_FROM_EXPRS = {
    "days_instalment": "double(floor(days_instalment)) + 1",
    "months_balance": "30 * (months_balance + 1D)",
}


def build_point_in_time_features(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build 81 features per dated previous application from data available before its decision."""
    previous = sources["previous_application"]
    applications = previous.filter(f"{_DECISION_DAY} IS NOT NULL").select(
        CONTRACT_KEY, CLIENT_KEY, _DECISION_DAY
    )
    applications = cut_lineage(applications.distinct())
    cutoffs = applications.select(CLIENT_KEY, _DECISION_DAY).distinct()
    payments = _get_latest_rows_as_of(
        sources["installments_payments"],
        "days_instalment",
        PAYMENT_VALUE_COLUMNS,
        cutoffs,
    )
    loans = _get_latest_rows_as_of(
        sources["pos_cash_balance"], "months_balance", LOAN_VALUE_COLUMNS, cutoffs
    )
    cards = _get_latest_rows_as_of(
        sources["credit_card_balance"], "months_balance", CARD_VALUE_COLUMNS, cutoffs
    )
    as_of_payment_exprs = {
        name: f"IF(days_entry_payment < {_DECISION_DAY}, {name}, NULL)"
        for name in ("days_entry_payment", "amt_payment")
    }
    summaries = (
        summarise_previous_by_day(previous),
        summarise_payments(
            with_sql_columns(payments, as_of_payment_exprs), [CLIENT_KEY, _DECISION_DAY]
        ),
        summarise_loans(loans, [CLIENT_KEY, _DECISION_DAY]),
        summarise_cards(cards, [CLIENT_KEY, _DECISION_DAY]),
    )
    keyed_summaries = (
        with_sql_columns(summary, {CLIENT_KEY: _AS_OF_KEY}).drop(_DECISION_DAY)
        for summary in summaries
    )
    keyed_applications = applications.selectExpr(
        CONTRACT_KEY, f"{_AS_OF_KEY} AS {CLIENT_KEY}"
    )
    joined = look_up(
        keyed_applications,
        dict(zip(BACKFILLED_SUMMARIES, keyed_summaries)),
        CLIENT_KEY,
        [CONTRACT_KEY],
    )
    return joined.selectExpr(
        CONTRACT_KEY, f"{CLIENT_KEY}.*", f"* EXCEPT ({CONTRACT_KEY}, {CLIENT_KEY})"
    )


def _get_latest_rows_as_of(
    history: DataFrame, time_col: str, value_cols: Sequence[str], cutoffs: DataFrame
) -> DataFrame:
    """Return the latest rows available as of each cutoff, still partitioned by client.

    At most twelve rows from any one day can be selected. Hot keys are pruned to those rows
    first, so their timeline size is bounded by the number of days rather than the row count.
    """
    columns = [time_col, "row_seq", *value_cols]
    known_from_expr = f"{_AVAILABLE_FROM_EXPRS[time_col]} AS known_from"
    dated_history = history.select(CLIENT_KEY, *columns).filter(
        f"{CLIENT_KEY} IS NOT NULL AND {time_col} IS NOT NULL"
    )
    regular_rows, hot_rows = split_hot_keys(dated_history, CLIENT_KEY)
    pruned_hot_rows = top_n_per_key(
        hot_rows.selectExpr("*", known_from_expr),
        [CLIENT_KEY, "known_from"],
        f"{time_col} DESC, row_seq",
        max(WINDOW_SIZES),
    )
    candidate_rows = regular_rows.unionByName(
        pruned_hot_rows.select(dated_history.columns)
    )

    # Sort each cutoff after the rows that become available on the same day.
    order_by = f"coalesce({_DECISION_DAY}, {_AVAILABLE_FROM_EXPRS[time_col]}), {time_col} NULLS LAST, row_seq DESC"
    running_window = (
        f"PARTITION BY {CLIENT_KEY} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    indexed_rows = (
        candidate_rows.unionByName(cutoffs, allowMissingColumns=True)
        .repartition(CLIENT_KEY)
        .selectExpr("*", f"int(count({time_col}) OVER ({running_window})) AS place")
    )
    row_struct = f"struct(place, {', '.join(columns)})"
    timelines = aggregate_by(
        indexed_rows,
        [CLIENT_KEY],
        {
            "line": f"sort_array(collect_list(IF({_DECISION_DAY} IS NULL, {row_struct}, NULL)))",
            "moments": f"collect_list(IF({_DECISION_DAY} IS NULL, NULL, struct({_DECISION_DAY}, place)))",
        },
    )
    latest_slice = f"slice(line, greatest(m.place - {max(WINDOW_SIZES) - 1}, 1), least(m.place, {max(WINDOW_SIZES)}))"
    return timelines.selectExpr(
        CLIENT_KEY,
        f"inline(transform(moments, m -> struct(m.{_DECISION_DAY} AS {_DECISION_DAY}, {latest_slice} AS latest)))",
    ).selectExpr(CLIENT_KEY, _DECISION_DAY, "inline(latest)")
