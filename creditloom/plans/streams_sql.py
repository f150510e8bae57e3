"""DuckDB reference queries that compute the expected streaming results over the full input."""

from creditloom.plans.evaluation_sql import RISK_AND_DECISION
from creditloom.plans.history_sql import RECENT_PAYMENT_FEATURES

DAILY_DECISIONS = f"""
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day, decision,
           count(*) AS n_applications, coalesce(sum(amt_credit), 0) AS amt_credit_sum
    FROM (SELECT DISTINCT intake_id, submitted_at, amt_credit, {RISK_AND_DECISION}
          FROM application_intake)
    GROUP BY ALL"""

RECENT_PAYMENT_DELAYS = f"""
    SELECT sk_id_curr, n_seen, inst_delay_mean_3m, inst_delay_mean_6m, inst_delay_mean_12m,
           inst_is_late_sum_12m, inst_delay_trend
    FROM (SELECT sk_id_curr, count(*) AS n_seen FROM installments_payments GROUP BY ALL)
    JOIN ({RECENT_PAYMENT_FEATURES}) USING (sk_id_curr)"""
