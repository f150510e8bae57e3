"""DuckDB SQL for the portfolio reports."""

from creditloom.plans.history_sql import (
    BUREAU_FEATURES,
    BUREAU_STATUS_HISTORY,
    RECENT_PAYMENT_FEATURES,
)
from creditloom.plans.layout_sql import (
    APPLICATIONS,
    FORM_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    melt_sql,
)
from creditloom.plans.preparation_sql import NAMED_FEATURES

_OUTCOME = (
    "count(*) AS n_rows, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate"
)

_LEADING_FEATURES = [
    "annuity_credit_ratio",
    "bureau_debt_ratio_mean",
    "inst_delay_trend",
]
_WITH_LEADING_FEATURES = f"""
    SELECT *, amt_annuity / (amt_credit + 1e-5) AS annuity_credit_ratio
    FROM ({APPLICATIONS})
    LEFT JOIN ({RECENT_PAYMENT_FEATURES}) USING (sk_id_curr)
    LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)"""

WORSENING_PAYERS = f"""
    SELECT dataset, sk_id_curr, inst_delay_mean_3m, inst_delay_mean_12m, inst_delay_trend,
           annuity_credit_ratio, bureau_debt_ratio_mean
    FROM ({_WITH_LEADING_FEATURES}) WHERE inst_delay_trend > 1e-6"""

DEFAULT_RATE_BY_CATEGORY = f"""
    SELECT column_name, coalesce(value, 'nan') AS category, {_OUTCOME},
           default_rate / (SELECT nullif(avg(target), 0) FROM application_train) AS lift,
           0.8e0 * coalesce(sum(amt_credit) FILTER (target = 1), 0) AS default_loss
    FROM ({melt_sql("application_train", TEXT_COLUMNS, "VARCHAR", "target, amt_credit")})
    GROUP BY column_name, category"""

DEFAULT_RATE_BY_MISSINGNESS = f"""
    SELECT column_name,
           count(*) FILTER (missing) AS n_missing, count(*) FILTER (NOT missing) AS n_present,
           avg(target) FILTER (missing) AS rate_missing,
           avg(target) FILTER (NOT missing) AS rate_present
    FROM unnest({FORM_COLUMNS}) names(column_name)
    LEFT JOIN (
        SELECT *, value IS NULL OR (column_name = 'days_employed' AND value = '365243') AS missing
        FROM ({melt_sql("application_train", FORM_COLUMNS, "VARCHAR", "target")})) USING (column_name)
    GROUP BY column_name"""

DEFAULT_RATE_BY_FEATURE_DECILE = f"""
    WITH train AS (FROM ({_WITH_LEADING_FEATURES}) WHERE dataset = 'train'),
    rounded AS (
        SELECT column_name AS feature, target, round(value, 6) AS v
        FROM ({melt_sql("train", _LEADING_FEATURES, "DOUBLE", "target")})),
    placed AS (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY v NULLS LAST) - 1 AS n_smaller,
               count(v) OVER (PARTITION BY feature) AS n
        FROM rounded)
    SELECT feature, (CASE WHEN v IS NULL THEN 0 ELSE 1 + 10 * n_smaller // n END)::INT AS decile,
           {_OUTCOME}, min(v) AS min_value, max(v) AS max_value
    FROM placed GROUP BY feature, decile"""

THIN_FILE_DEFAULT_RATES = f"""
    SELECT * EXCLUDE (target), {_OUTCOME}
    FROM (SELECT target,
                 sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
                 sk_id_curr IN (SELECT sk_id_curr FROM ({BUREAU_STATUS_HISTORY}))
                     AS has_bureau_months,
                 sk_id_curr IN (SELECT sk_id_curr FROM previous_application) AS has_previous,
                 sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS has_payments,
                 sk_id_curr IN (SELECT sk_id_curr FROM pos_cash_balance) AS has_pos,
                 sk_id_curr IN (SELECT sk_id_curr FROM credit_card_balance) AS has_card
          FROM application_train)
    GROUP BY ALL"""

FEATURE_TARGET_CORRELATION = f"""
    WITH numbers AS (
        SELECT COLUMNS(* EXCLUDE (dataset, sk_id_curr, {", ".join(TEXT_COLUMNS)}))::DOUBLE
        FROM (SELECT 'train' AS dataset) LEFT JOIN ({NAMED_FEATURES}) USING (dataset))
    SELECT feature, count(value) AS n_values,
           CASE WHEN count(DISTINCT value) > 1
                 AND count(DISTINCT target) FILTER (value IS NOT NULL) > 1
                THEN corr(value, target) END AS correlation
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
    GROUP BY feature"""

REDUNDANT_FEATURE_PAIRS = f"""
    WITH known AS MATERIALIZED (
        FROM ({melt_sql("application_train", NUMERIC_COLUMNS, "DOUBLE")}) WHERE value IS NOT NULL)
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_rows,
           corr(a.value, b.value) AS correlation
    FROM known a JOIN known b ON a.sk_id_curr = b.sk_id_curr AND a.column_name < b.column_name
    GROUP BY ALL
    HAVING n_rows >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
       AND abs(correlation) >= 0.9"""

APPLICANT_DRIFT_REPORT = f"""
    WITH applications AS ({APPLICATIONS}),
    numbers AS MATERIALIZED ({melt_sql("applications", NUMERIC_COLUMNS, "DOUBLE", "dataset")}),
    cuts AS (
        SELECT column_name, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS cuts
        FROM (SELECT column_name, list(value ORDER BY value) AS sorted
              FROM numbers WHERE dataset = 'train' AND value IS NOT NULL GROUP BY ALL)),
    binned AS (
        {melt_sql("applications", TEXT_COLUMNS, "VARCHAR", "dataset")}
        UNION ALL
        SELECT dataset, column_name,
               CASE WHEN value IS NOT NULL
                    THEN coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)::VARCHAR END
        FROM numbers LEFT JOIN cuts USING (column_name)),
    shares AS (
        SELECT column_name, 1 AS bin,
               count(*) FILTER (dataset = 'train')
                   / (SELECT nullif(count(*), 0) FROM application_train) AS train_share,
               count(*) FILTER (dataset = 'test')
                   / (SELECT nullif(count(*), 0) FROM application_test) AS test_share
        FROM binned GROUP BY column_name, value)
    SELECT column_name, count(bin) AS n_bins, sum((q - p) * ln(q / p)) AS psi
    FROM unnest({FORM_COLUMNS}) names(column_name)
    LEFT JOIN (SELECT *, CASE WHEN train_share < 1e-4 THEN 1e-4 ELSE train_share END AS p,
                      CASE WHEN test_share < 1e-4 THEN 1e-4 ELSE test_share END AS q
               FROM shares) USING (column_name)
    GROUP BY column_name"""
