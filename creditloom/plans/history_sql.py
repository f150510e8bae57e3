"""DuckDB SQL for the history queries. Each lookback window is aggregated separately, then joined."""

from collections.abc import Callable, Sequence

from creditloom.plans.layout_sql import APPLICATIONS, compact_form_sql

_SEVERITY = """CASE status WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3
                           WHEN '4' THEN 4 WHEN '5' THEN 5 ELSE 0 END"""


def _join_horizons_sql(
    horizon: Callable[..., str], window_sizes: Sequence = (3, 6, 12)
) -> str:
    first, *rest = (f"({horizon(size)})" for size in window_sizes)
    return first + "".join(
        f" FULL JOIN {subquery} USING (sk_id_curr)" for subquery in rest
    )


def _recency_rank_sql(table: str, time_column: str) -> str:
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY sk_id_curr ORDER BY {time_column} DESC NULLS LAST, row_seq)::INT AS recency
        FROM {table}"""


BUREAU_ROW_METRICS = """
    SELECT *, (amt_annuity IS NULL)::INT AS flag_amt_annuity_null,
           (amt_credit_max_overdue IS NULL)::INT AS flag_max_overdue_null,
           coalesce(credit_active = 'Active', false)::INT AS credit_active_bin,
           amt_credit_sum_debt / (amt_credit_sum + 1e-5) AS debt_credit_ratio,
           amt_credit_max_overdue / (amt_credit_sum_debt + 1e-5) AS overdue_debt_ratio
    FROM bureau"""

DISTINCT_CREDIT_OWNERS = "SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau"

BUREAU_FEATURES = """
    SELECT sk_id_curr,
           count(*) AS bureau_n_credits,
           count(*) FILTER (credit_active = 'Active') AS bureau_n_active,
           avg(days_credit) AS bureau_days_credit_mean,
           max(days_credit) AS bureau_days_credit_max,
           stddev_samp(days_credit) AS bureau_days_credit_std,
           avg(credit_day_overdue) AS bureau_overdue_days_mean,
           max(credit_day_overdue) AS bureau_overdue_days_max,
           coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum,
           coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_debt_sum,
           avg(amt_credit_max_overdue) AS bureau_amt_overdue_mean,
           avg(amt_credit_sum_debt / (amt_credit_sum + 1e-5)) AS bureau_debt_ratio_mean,
           avg(amt_credit_max_overdue / (amt_credit_sum_debt + 1e-5)) AS bureau_overdue_ratio_mean,
           count(*) - count(amt_annuity) AS bureau_flag_annuity_null_sum,
           count(*) - count(amt_credit_max_overdue) AS bureau_flag_overdue_null_sum,
           bureau_n_active / (bureau_n_credits + 1e-5) AS bureau_active_ratio
    FROM bureau GROUP BY sk_id_curr"""

BUREAU_STATUS_HISTORY = f"""
    SELECT sk_id_curr, sk_id_bureau, months_balance, {_SEVERITY} AS status_num
    FROM bureau_balance
    JOIN ({DISTINCT_CREDIT_OWNERS}) USING (sk_id_bureau)
    WHERE months_balance < 0"""

BUREAU_BALANCE_FEATURES = f"WITH statuses AS ({BUREAU_STATUS_HISTORY}) FROM " + _join_horizons_sql(
    lambda w: f"""
        SELECT sk_id_curr,
               avg(status_num) AS bb_status_mean_{w}m,
               max(status_num) AS bb_status_max_{w}m,
               stddev_samp(status_num) AS bb_status_std_{w}m,
               count(*) AS bb_n_records_{w}m
        FROM statuses WHERE months_balance >= -{w} GROUP BY sk_id_curr"""
)

STATUS_ROLL_RATES = f"""
    WITH months AS (
        SELECT sk_id_bureau, months_balance, max({_SEVERITY}) AS severity
        FROM bureau_balance WHERE months_balance < 0 GROUP BY ALL),
    moves AS (
        SELECT a.severity AS from_status, b.severity AS to_status, count(*) AS n_moves
        FROM months a JOIN months b
          ON a.sk_id_bureau = b.sk_id_bureau AND a.months_balance + 1 = b.months_balance
        GROUP BY ALL)
    SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_status) AS roll_rate FROM moves"""

PREVIOUS_ROW_METRICS = """
    SELECT *, (amt_down_payment IS NULL)::INT AS flag_down_null,
           amt_credit / (amt_application + 1e-5) AS credit_app_ratio,
           coalesce(name_contract_status = 'Approved', false)::INT AS is_approved,
           coalesce(name_contract_status = 'Refused', false)::INT AS is_refused,
           coalesce(name_contract_status = 'Canceled', false)::INT AS is_canceled
    FROM previous_application"""

PREVIOUS_APPLICATION_FEATURES = """
    SELECT sk_id_curr,
           count(*) AS prev_n_apps,
           count(*) FILTER (name_contract_status = 'Approved') AS prev_n_approved,
           count(*) FILTER (name_contract_status = 'Refused') AS prev_n_refused,
           count(*) FILTER (name_contract_status = 'Canceled') AS prev_n_canceled,
           avg(amt_credit) AS prev_amt_credit_mean,
           max(amt_credit) AS prev_amt_credit_max,
           avg(amt_annuity) AS prev_amt_annuity_mean,
           avg(amt_credit / (amt_application + 1e-5)) AS prev_credit_app_ratio,
           avg(days_decision) AS prev_days_decision_mean,
           count(*) - count(amt_down_payment) AS prev_flag_down_null_sum,
           prev_n_approved / (prev_n_apps + 1e-5) AS prev_approval_rate,
           prev_n_refused / (prev_n_apps + 1e-5) AS prev_refusal_rate
    FROM previous_application GROUP BY sk_id_curr"""

CONTRACT_HISTORY_ROLLUP = """
    WITH paid AS (
        SELECT sk_id_prev, count(*) AS n, sum(amt_payment) AS amount,
               max(days_entry_payment - days_instalment) AS delay_max
        FROM installments_payments GROUP BY ALL),
    reported AS (
        SELECT sk_id_prev, count(DISTINCT months_balance) AS n, max(sk_dpd) AS dpd_max
        FROM (FROM pos_cash_balance UNION ALL BY NAME FROM credit_card_balance) GROUP BY ALL),
    last_card AS (
        SELECT DISTINCT ON (sk_id_prev) sk_id_prev, amt_balance
        FROM credit_card_balance ORDER BY sk_id_prev, months_balance DESC, row_seq)
    SELECT DISTINCT sk_id_prev, sk_id_curr, name_contract_status, amt_credit,
           coalesce(paid.n, 0) AS n_payments, coalesce(amount, 0) AS amt_paid, delay_max,
           coalesce(reported.n, 0) AS n_months, dpd_max, amt_balance AS last_card_balance
    FROM previous_application
    LEFT JOIN paid USING (sk_id_prev)
    LEFT JOIN reported USING (sk_id_prev)
    LEFT JOIN last_card USING (sk_id_prev)"""

PAYMENT_ROW_METRICS = """
    SELECT *, days_entry_payment - days_instalment AS delay_days,
           amt_payment / (amt_instalment + 1e-5) AS payment_ratio,
           CASE WHEN amt_payment > amt_instalment THEN 0
                ELSE amt_instalment - amt_payment END AS amt_underpaid,
           coalesce(delay_days > 0, false)::INT AS is_late,
           coalesce(delay_days > 30, false)::INT AS is_very_late,
           (amt_payment IS NULL)::INT AS flag_pay_null
    FROM installments_payments"""

_RANKED_PAYMENTS = _recency_rank_sql(f"({PAYMENT_ROW_METRICS})", "days_instalment")

LATEST_PAYMENTS_PER_CLIENT = f"""
    SELECT sk_id_curr, recency, row_seq, sk_id_prev, days_instalment, delay_days, payment_ratio,
           amt_underpaid, is_late, is_very_late, flag_pay_null
    FROM ({_RANKED_PAYMENTS}) WHERE recency <= 12"""

RECENT_PAYMENT_FEATURES = f"""
    WITH ranked AS ({_RANKED_PAYMENTS})
    SELECT *, inst_delay_mean_3m - inst_delay_mean_12m AS inst_delay_trend FROM """ + _join_horizons_sql(
    lambda n: f"""
        SELECT sk_id_curr,
               avg(delay_days) AS inst_delay_mean_{n}m,
               max(delay_days) AS inst_delay_max_{n}m,
               stddev_samp(delay_days) AS inst_delay_std_{n}m,
               avg(payment_ratio) AS inst_pay_ratio_mean_{n}m,
               min(payment_ratio) AS inst_pay_ratio_min_{n}m,
               stddev_samp(payment_ratio) AS inst_pay_ratio_std_{n}m,
               sum(is_late)::BIGINT AS inst_is_late_sum_{n}m,
               sum(is_very_late)::BIGINT AS inst_is_very_late_sum_{n}m,
               coalesce(sum(amt_underpaid), 0) AS inst_underpaid_sum_{n}m,
               count(amt_instalment) AS inst_n_{n}m
        FROM ranked WHERE recency <= {n} GROUP BY sk_id_curr"""
)

ROLLING_LATENESS_HISTORY = """
    SELECT sk_id_curr, c::INT AS cutoff_day,
           count(*) AS n_due,
           count(*) FILTER (days_entry_payment IS NULL OR days_entry_payment >= c) AS n_open,
           count(*) FILTER (days_instalment < days_entry_payment AND days_entry_payment < c)
               AS n_late,
           avg(days_entry_payment - days_instalment) FILTER (days_entry_payment < c) AS delay_mean
    FROM installments_payments
    JOIN range(0, -331, -30) cutoffs(c) ON c - 90 <= days_instalment AND days_instalment < c
    GROUP BY sk_id_curr, c"""

INSTALLMENT_LEDGER = """
    SELECT sk_id_curr, sk_id_prev, num_instalment_number,
           any_value(num_instalment_version ORDER BY row_seq) AS num_instalment_version,
           any_value(days_instalment ORDER BY row_seq) AS days_instalment,
           max(days_entry_payment) AS days_entry_payment,
           any_value(amt_instalment ORDER BY row_seq) AS amt_instalment,
           coalesce(sum(amt_payment), 0) AS amt_payment,
           count(*) AS n_payments
    FROM installments_payments WHERE num_instalment_number IS NOT NULL GROUP BY ALL"""

COLLAPSE_SPLIT_PAYMENTS = f"""
    SELECT * EXCLUDE (n_payments),
           days_entry_payment - days_instalment AS dpd,
           CASE WHEN dpd < 0 THEN 0 ELSE dpd END AS late_days,
           CASE WHEN dpd >= 0 THEN 0 ELSE -dpd END AS early_days,
           CASE WHEN amt_payment > amt_instalment THEN 0
                ELSE amt_instalment - amt_payment END AS underpayment,
           coalesce(dpd > 0, false)::INT AS is_late,
           coalesce(underpayment > 0, false)::INT AS is_underpaid,
           (days_entry_payment IS NULL)::INT AS is_missing_payment
    FROM ({INSTALLMENT_LEDGER})"""

INSTALLMENT_LIFETIME_FEATURES = f"""
    SELECT sk_id_curr,
           count(*) AS instalment_count,
           count(DISTINCT num_instalment_version) AS num_instalment_version_nunique,
           avg(dpd) AS dpd_mean, max(dpd) AS dpd_max, stddev_samp(dpd) AS dpd_std,
           avg(late_days) AS late_days_mean, max(late_days) AS late_days_max,
           coalesce(sum(late_days), 0) AS late_days_sum,
           avg(early_days) AS early_days_mean, max(early_days) AS early_days_max,
           stddev_samp(early_days) AS early_days_std,
           avg(underpayment) AS underpayment_mean, max(underpayment) AS underpayment_max,
           coalesce(sum(underpayment), 0) AS underpayment_sum,
           avg(is_late) AS is_late_mean, sum(is_late)::BIGINT AS is_late_sum,
           avg(is_underpaid) AS is_underpaid_mean, sum(is_underpaid)::BIGINT AS is_underpaid_sum,
           avg(is_missing_payment) AS is_missing_payment_mean,
           sum(is_missing_payment)::BIGINT AS is_missing_payment_sum
    FROM ({COLLAPSE_SPLIT_PAYMENTS}) GROUP BY sk_id_curr"""

_DAY_WINDOWS = _join_horizons_sql(
    lambda d: f"""
        SELECT sk_id_curr,
               avg(dpd) AS dpd_mean_last_{d}d,
               max(dpd) AS dpd_max_last_{d}d,
               avg(late_days) AS late_days_mean_last_{d}d,
               max(late_days) AS late_days_max_last_{d}d,
               coalesce(sum(late_days), 0) AS late_days_sum_last_{d}d,
               avg(underpayment) AS underpayment_mean_last_{d}d,
               coalesce(sum(underpayment), 0) AS underpayment_sum_last_{d}d,
               avg(is_late) AS is_late_mean_last_{d}d,
               sum(is_late)::BIGINT AS is_late_sum_last_{d}d,
               avg(is_underpaid) AS is_underpaid_mean_last_{d}d,
               sum(is_underpaid)::BIGINT AS is_underpaid_sum_last_{d}d
        FROM installments WHERE days_instalment >= -{d} GROUP BY sk_id_curr""",
    (90, 180, 360),
)

INSTALLMENT_WINDOW_FEATURES = f"""
    WITH installments AS ({COLLAPSE_SPLIT_PAYMENTS})
    FROM (SELECT DISTINCT sk_id_curr FROM installments)
    LEFT JOIN (FROM {_DAY_WINDOWS}) USING (sk_id_curr)"""

INSTALLMENT_FEATURES = f"""
    FROM ({INSTALLMENT_LIFETIME_FEATURES})
    JOIN ({INSTALLMENT_WINDOW_FEATURES}) USING (sk_id_curr)"""

INSTALLMENT_FEATURE_REFRESH = f"""
    WITH loads AS (
        SELECT sk_id_curr, loaded_at = max(loaded_at) OVER () AS is_new
        FROM installments_payments WHERE num_instalment_number IS NOT NULL),
    changes AS (
        SELECT sk_id_curr,
               CASE WHEN bool_and(is_new) THEN 'inserted'
                    WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change_type
        FROM loads GROUP BY sk_id_curr)
    FROM changes JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)"""

INSTALLMENT_FEATURE_EXPORT = f"""
    SELECT dataset, sk_id_curr, target, {compact_form_sql()}, lifetime.* EXCLUDE (sk_id_curr),
           list_value(*COLUMNS('_last_[0-9]+d$'))::DOUBLE[] AS window_features
    FROM ({APPLICATIONS})
    LEFT JOIN ({INSTALLMENT_LIFETIME_FEATURES}) lifetime USING (sk_id_curr)
    LEFT JOIN ({INSTALLMENT_WINDOW_FEATURES}) USING (sk_id_curr)"""

POS_CASH_FEATURES = f"""
    WITH ranked AS ({_recency_rank_sql("pos_cash_balance", "months_balance")})
    SELECT *, pos_dpd_mean_3m - pos_dpd_mean_12m AS pos_dpd_trend FROM """ + _join_horizons_sql(
    lambda n: f"""
        SELECT sk_id_curr,
               avg(sk_dpd) AS pos_dpd_mean_{n}m,
               max(sk_dpd) AS pos_dpd_max_{n}m,
               coalesce(sum(sk_dpd), 0)::BIGINT AS pos_dpd_sum_{n}m,
               avg(sk_dpd_def) AS pos_dpd_def_mean_{n}m,
               count(*) AS pos_n_{n}m
        FROM ranked WHERE recency <= {n} GROUP BY sk_id_curr"""
)

CARD_ROW_METRICS = """
    SELECT *, amt_balance / (amt_credit_limit_actual + 1e-5) AS utilization,
           (amt_payment_current IS NULL)::INT AS flag_pay_null,
           amt_payment_current / (amt_inst_min_regularity + 1e-5) AS payment_ratio
    FROM credit_card_balance"""

CREDIT_CARD_FEATURES = f"""
    WITH ranked AS ({_recency_rank_sql(f"({CARD_ROW_METRICS})", "months_balance")})
    SELECT *, cc_utilization_mean_3m - cc_utilization_mean_12m AS cc_utilization_trend
    FROM """ + _join_horizons_sql(
    lambda n: f"""
        SELECT sk_id_curr,
               avg(utilization) AS cc_utilization_mean_{n}m,
               max(utilization) AS cc_utilization_max_{n}m,
               stddev_samp(utilization) AS cc_utilization_std_{n}m,
               avg(sk_dpd) AS cc_dpd_mean_{n}m,
               max(sk_dpd) AS cc_dpd_max_{n}m,
               avg(payment_ratio) AS cc_pay_ratio_mean_{n}m,
               count(*) - count(amt_payment_current) AS cc_pay_null_sum_{n}m
        FROM ranked WHERE recency <= {n} GROUP BY sk_id_curr"""
)

CARD_MONTH_WINDOW_FEATURES = "FROM " + _join_horizons_sql(
    lambda w: f"""
        SELECT sk_id_curr,
               count(DISTINCT sk_id_prev) AS n_cards_{w}m,
               avg(amt_balance / (amt_credit_limit_actual + 1e-5)) AS utilization_mean_{w}m,
               max(sk_dpd) AS dpd_max_{w}m,
               coalesce(sum(amt_drawings_atm_current), 0) AS atm_amount_sum_{w}m,
               coalesce(sum(cnt_drawings_atm_current), 0) AS atm_count_sum_{w}m
        FROM credit_card_balance WHERE months_balance BETWEEN -{w} AND -1 GROUP BY sk_id_curr"""
)

DELINQUENCY_SPELLS = """
    WITH late AS (
        FROM (FROM pos_cash_balance UNION ALL BY NAME FROM credit_card_balance)
        WHERE months_balance < 0 AND sk_dpd > 0),
    starts AS (
        SELECT sk_id_curr, months_balance AS first_month FROM late
        EXCEPT SELECT sk_id_curr, months_balance + 1 FROM late)
    SELECT late.sk_id_curr, first_month, max(months_balance) AS last_month,
           count(DISTINCT months_balance)::INT AS n_months, max(sk_dpd) AS dpd_max,
           count(DISTINCT sk_id_prev) AS n_contracts
    FROM late ASOF JOIN starts
      ON late.sk_id_curr = starts.sk_id_curr AND months_balance >= first_month
    GROUP BY ALL"""

# The six history summary queries, keyed by feature name prefix.
SUMMARIES = {
    "bureau": BUREAU_FEATURES,
    "bb": BUREAU_BALANCE_FEATURES,
    "prev": PREVIOUS_APPLICATION_FEATURES,
    "inst": RECENT_PAYMENT_FEATURES,
    "pos": POS_CASH_FEATURES,
    "cc": CREDIT_CARD_FEATURES,
}


def summary_arrays_sql(prefixes: Sequence[str]) -> str:
    """Build a select list that packs the feature columns for each prefix into an array."""
    return ", ".join(
        f"list_value(*COLUMNS('^{p}_'))::DOUBLE[] AS {p}_agg" for p in prefixes
    )


HISTORY_FEATURE_STORE = f"""
    SELECT sk_id_curr, {summary_arrays_sql(list(SUMMARIES))}
    FROM {_join_horizons_sql(SUMMARIES.get, list(SUMMARIES))}"""
