"""DuckDB reference queries for cleaning, encoding and the model input tables."""

from creditloom.plans.history_sql import INSTALLMENT_FEATURES, SUMMARIES
from creditloom.plans.layout_sql import (
    APPLICATIONS,
    FORM_COLUMNS,
    TEXT_COLUMNS,
    melt_sql,
    compact_form_sql,
)

_DROPPED = (
    "days_birth",
    "days_registration",
    "days_id_publish",
    "days_last_phone_change",
)
_SCORES = "[ext_source_1, ext_source_2, ext_source_3]"

_DERIVED = f"""
    coalesce(raw_days_employed = 365243, false)::INT AS flag_days_employed_anomaly,
    days_birth / -365.25e0 AS age_years,
    days_employed / -365.25e0 AS years_employed,
    days_registration / -365.25e0 AS years_registration,
    days_id_publish / -365.25e0 AS years_id_publish,
    amt_credit / (amt_income_total + 1e-5) AS credit_income_ratio,
    amt_annuity / (amt_income_total + 1e-5) AS annuity_income_ratio,
    amt_credit / (amt_goods_price + 1e-5) AS credit_goods_ratio,
    amt_income_total / (cnt_fam_members + 1e-5) AS income_per_member,
    amt_annuity / (amt_credit + 1e-5) AS annuity_credit_ratio,
    amt_credit - amt_goods_price AS loan_value_gap,
    (amt_annuity IS NULL)::INT AS flag_amt_annuity_null,
    (amt_goods_price IS NULL)::INT AS flag_amt_goods_price_null,
    (amt_income_total IS NULL)::INT AS flag_amt_income_total_null,
    (days_employed IS NULL)::INT AS flag_years_employed_null,
    (cnt_fam_members IS NULL)::INT AS flag_cnt_fam_members_null,
    (ext_source_1 IS NULL)::INT AS flag_ext_source_1_null,
    (ext_source_2 IS NULL)::INT AS flag_ext_source_2_null,
    (ext_source_3 IS NULL)::INT AS flag_ext_source_3_null,
    list_avg({_SCORES}) AS ext_source_mean,
    list_min({_SCORES}) AS ext_source_min,
    list_max({_SCORES}) AS ext_source_max,
    list_stddev_samp({_SCORES}) AS ext_source_std,
    coalesce(list_product({_SCORES}), 1) AS ext_source_product"""

_WITHOUT_SENTINEL = f"""
    SELECT * REPLACE (nullif(a.days_employed, 365243) AS days_employed),
           a.days_employed AS raw_days_employed
    FROM ({APPLICATIONS}) a"""

CLEAN_APPLICATION = f"""
    SELECT dataset, sk_id_curr, target, {compact_form_sql(_DROPPED)}, {_DERIVED}
    FROM ({_WITHOUT_SENTINEL})"""

# All applications with their 248 features as named columns, before label encoding.
NAMED_FEATURES = f"""
    FROM (SELECT * EXCLUDE (raw_days_employed, {", ".join(_DROPPED)}), {_DERIVED}
          FROM ({_WITHOUT_SENTINEL}))
    {" ".join(f"LEFT JOIN ({summary}) USING (sk_id_curr)" for summary in SUMMARIES.values())}"""

LABEL_ENCODE_FIT = f"""
    SELECT column_name, category,
           (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code, n_rows
    FROM (SELECT column_name, coalesce(value, 'nan') AS category, count(*) AS n_rows
          FROM ({melt_sql("application_train", TEXT_COLUMNS, "VARCHAR")}) GROUP BY ALL)"""


def _place(text: str, training_expr: str) -> str:
    """Build SQL for the 0-based index of ``text`` in an expression's sorted distinct training values."""
    categories_sql = (
        f"SELECT list_sort(list_distinct(list({training_expr}))) FROM application_train"
    )
    return f"list_position(({categories_sql}), {text}) - 1"


def _seen_code_sql(column: str) -> str:
    return _place(f"coalesce(a.{column}, 'nan')", f"coalesce({column}, 'nan')")


def _encode_column_sql(column: str) -> str:
    category = f"coalesce({column}, 'nan')"
    next_code = f"(SELECT count(DISTINCT {category}) FROM application_train)"
    unknown_code = _place("'unknown'", category)
    return f"coalesce({_seen_code_sql(column)}, {unknown_code}, {next_code})::INT AS {column}"


LABEL_ENCODE_APPLY = f"""
    SELECT sk_id_curr, {", ".join(map(_encode_column_sql, TEXT_COLUMNS))},
           {" + ".join(f"({_seen_code_sql(name)} IS NULL)::INT" for name in TEXT_COLUMNS)} AS n_unseen
    FROM application_test a"""

SPLIT_BALANCE = """
    SELECT split, sum(n)::BIGINT AS split_rows, sum(n * target) / sum(n) AS split_default_rate
    FROM (SELECT target, unnest(['holdout', 'train']) AS split,
                 unnest([round(count(*) / 5), count(*) - round(count(*) / 5)]) AS n
          FROM application_train GROUP BY target)
    WHERE n > 0 GROUP BY split"""

CLASS_WEIGHTS = """
    SELECT sk_id_curr, target,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
           CASE target WHEN 1 THEN 11e0 ELSE 1e0 END AS baseline_weight
    FROM application_train"""

MODEL_INPUT_TABLE = f"""
    SELECT dataset, sk_id_curr, target,
           list_value(*COLUMNS(* EXCLUDE (dataset, sk_id_curr, target)))::DOUBLE[] AS features
    FROM (SELECT * REPLACE ({", ".join(map(_encode_column_sql, TEXT_COLUMNS))}) FROM ({NAMED_FEATURES}) a)"""

_NUMBERED_FORM = ", ".join(
    f"{_place(f'a.{name}', name)} AS {name}" if name in TEXT_COLUMNS else name
    for name in FORM_COLUMNS
)

BASELINE_INPUT_TABLE = f"""
    SELECT sk_id_curr, target,
           list_value(*COLUMNS(* EXCLUDE (sk_id_curr, target)))::DOUBLE[] AS features
    FROM (SELECT sk_id_curr, target, {_NUMBERED_FORM} FROM application_train a)
    LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)"""
