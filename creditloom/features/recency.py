"""Short, medium and long lookback windows shared by the recent-behaviour features.

The suffixes ``_3m``, ``_6m`` and ``_12m`` denote calendar months for bureau credits. For payments
and for loan and card snapshots they denote the client's latest N rows across all contracts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.operators.frames import aggregate_by
from creditloom.operators.horizons import (
    Statistic,
    build_aggregate_exprs,
    last_n_horizons,
    over,
    lookback_horizons,
)
from creditloom.operators.ordering import top_n_per_key
from creditloom.sources.schemas import CLIENT_KEY

WINDOW_SIZES = (3, 6, 12)
ROW_WINDOWS = last_n_horizons("recency", WINDOW_SIZES, "_{}m")
MONTH_WINDOWS = lookback_horizons("months_balance", WINDOW_SIZES, "_{}m")

# Month 0 is the application month, so including it or later months would cause target leakage.
PAST_MONTHS_FILTER = "months_balance < 0"
PAST_YEAR_FILTER = f"months_balance >= {-max(WINDOW_SIZES)} AND {PAST_MONTHS_FILTER}"


def get_latest_rows(
    history: DataFrame, time_col: str, keys: Sequence[str] = (CLIENT_KEY,)
) -> DataFrame:
    """Return the latest 12 rows per key, ranked in ``recency``; ties use ascending ``row_seq``."""
    return top_n_per_key(
        history,
        keys,
        f"{time_col} DESC NULLS LAST, row_seq",
        max(WINDOW_SIZES),
        "recency",
    )


def summarise_recent_rows(
    latest_rows: DataFrame,
    statistics: Sequence[Statistic],
    trend_prefix: str,
    keys: Sequence[str] = (CLIENT_KEY,),
) -> DataFrame:
    """Aggregate the output of ``get_latest_rows`` over each row window and add a trend column."""
    summary = aggregate_by(
        latest_rows, keys, build_aggregate_exprs(over(ROW_WINDOWS, *statistics))
    )
    return summary.selectExpr("*", trend_expr(trend_prefix))


def trend_expr(prefix: str) -> str:
    """Return SQL for ``<prefix>_trend``: shortest minus longest window mean. Positive is worse."""
    return f"{prefix}_mean_{min(WINDOW_SIZES)}m - {prefix}_mean_{max(WINDOW_SIZES)}m AS {prefix}_trend"
