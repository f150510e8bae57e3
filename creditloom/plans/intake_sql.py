"""DuckDB SQL for the application intake queries."""

from creditloom.plans.history_sql import SUMMARIES, summary_arrays_sql
from creditloom.plans.layout_sql import compact_form_sql

APPLICANT_UPSERT = f"""
    WITH latest AS (
        FROM application_intake WHERE sk_id_curr IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sk_id_curr ORDER BY submitted_at DESC, intake_id DESC) = 1)
    SELECT sk_id_curr, {compact_form_sql()}, intake_id, submitted_at,
           CASE WHEN sk_id_curr IN (SELECT sk_id_curr FROM application_test) THEN 'updated'
                ELSE 'inserted' END AS change_type
    FROM latest
    UNION ALL
    SELECT sk_id_curr, {compact_form_sql()}, NULL, NULL, 'kept'
    FROM application_test ANTI JOIN latest USING (sk_id_curr)"""

_WITHOUT_CARDS = [prefix for prefix in SUMMARIES if prefix != "cc"]

SCORING_LOOKUP_JOIN = f"""
    SELECT intake_id, sk_id_curr, {summary_arrays_sql(_WITHOUT_CARDS)},
           list_resize([]::DOUBLE[], 22) AS cc_agg
    FROM (SELECT DISTINCT intake_id, sk_id_curr FROM application_intake)
    {" ".join(f"LEFT JOIN ({SUMMARIES[p]}) USING (sk_id_curr)" for p in _WITHOUT_CARDS)}"""
