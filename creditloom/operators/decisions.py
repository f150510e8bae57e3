"""Decision rules that map a risk score to approve, review or block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import percent
from creditloom.functions.sql import inline_rows, literal
from creditloom.operators.frames import aggregate_by
from creditloom.sources.schemas import CLIENT_KEY

# The labels that the credit desk uses for approve, review and block.
APPROVE, REVIEW, BLOCK = DECISIONS = ("APROVAR", "REVISAR", "BLOQUEAR")

# Scores from this fraction of the threshold up to and including the threshold go to manual review.
REVIEW_SHARE = 0.8

# When no trained model is used, risk is derived from the second agency score and compared
# against a fixed threshold.
AGENCY_RISK = "1 - ext_source_2"
STANDING_THRESHOLD = 0.931

# Columns shown alongside risk and decision in the credit desk's preview of a scored batch.
PREVIEW_COLUMNS = (CLIENT_KEY, "amt_income_total", "amt_credit", "amt_annuity")
PREVIEW_ROWS = 25


def decision(risk_expr: str, threshold: float) -> str:
    """Return SQL for the decision. Only risk above the threshold blocks; nulls go to review."""
    review_threshold = REVIEW_SHARE * threshold
    return f"""
        CASE WHEN ({risk_expr}) > {literal(threshold)} THEN '{BLOCK}'
             WHEN ({risk_expr}) < {literal(review_threshold)} THEN '{APPROVE}'
             ELSE '{REVIEW}' END"""


def with_agency_decision(applications_df: DataFrame) -> DataFrame:
    """Add the agency ``risk`` and its ``decision`` at ``STANDING_THRESHOLD``."""
    return applications_df.selectExpr(
        "*",
        f"{AGENCY_RISK} AS risk",
        f"{decision(AGENCY_RISK, STANDING_THRESHOLD)} AS decision",
    )


def decision_mix(decisions_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the count and percentage of each decision, including those with no rows."""
    count_exprs = {label: f"count_if(decision = '{label}')" for label in DECISIONS}
    unpivot_expr = inline_rows(
        {"decision": literal(label), "n_rows": label, "pct": percent(label, "n_all")}
        for label in DECISIONS
    )
    return aggregate_by(
        decisions_df, group_cols, {"n_all": "count(*)", **count_exprs}
    ).selectExpr(*group_cols, unpivot_expr)


def get_earliest_submissions(
    submissions_df: DataFrame, columns: Sequence[str], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the ``n`` earliest distinct submissions, with a 1-based ``arrival_no``."""
    order_cols = ["received_at", "intake_id"]
    earliest_df = (
        submissions_df.select(*order_cols, *columns)
        .distinct()
        .orderBy(*order_cols)
        .limit(n)
    )
    indexed_df = earliest_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (index, form)"
    )
    return indexed_df.selectExpr("index + 1 AS arrival_no", "form.*").drop(
        "received_at"
    )
