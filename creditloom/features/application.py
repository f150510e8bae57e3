"""Application cleaning, shared by training and scoring to prevent training-serving skew."""

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import flag, ratio, row_statistics
from creditloom.functions.sql import literal
from creditloom.operators.frames import with_sql_columns

# Sentinel value of days_employed for applicants who are not employed.
DAYS_EMPLOYED_SENTINEL = 365243
DAYS_PER_YEAR = 365.25

EXT_SOURCE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

_DAYS_EMPLOYED_EXPR = f"nullif(days_employed, {DAYS_EMPLOYED_SENTINEL})"

# Maps each feature measured in years to its source day offset.
_YEAR_FEATURE_SOURCES = {
    "age_years": "days_birth",
    "years_employed": _DAYS_EMPLOYED_EXPR,
    "years_registration": "days_registration",
    "years_id_publish": "days_id_publish",
}
_COLUMNS_TO_DROP = (
    "days_birth",
    "days_registration",
    "days_id_publish",
    "days_last_phone_change",
)

LOAN_BURDEN_RATIOS = {
    "credit_income_ratio": ratio("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ratio("amt_annuity", "amt_income_total"),
    "credit_goods_ratio": ratio("amt_credit", "amt_goods_price"),
    "income_per_member": ratio("amt_income_total", "cnt_fam_members"),
    "annuity_credit_ratio": ratio("amt_annuity", "amt_credit"),
    "loan_value_gap": "amt_credit - amt_goods_price",
}

# Nulls in these columns are informative, so each gets a missing-value flag.
_MISSING_FLAG_COLUMNS = (
    "amt_annuity",
    "amt_goods_price",
    "amt_income_total",
    "years_employed",
    "cnt_fam_members",
    *EXT_SOURCE_COLUMNS,
)


def nullify_employment_sentinel(applications: DataFrame) -> DataFrame:
    """Replace the "not employed" sentinel in ``days_employed`` with null."""
    return with_sql_columns(applications, {"days_employed": _DAYS_EMPLOYED_EXPR})


def clean_applications(applications: DataFrame) -> DataFrame:
    """Derive ages, loan burden ratios, missing-value flags and external score statistics.

    Drops four raw day offsets and adds 24 columns when all external score columns are present.
    All other columns pass through. This is a row-wise projection with no cross-row dependencies.
    """
    derived = with_sql_columns(
        applications,
        {
            "days_employed": _DAYS_EMPLOYED_EXPR,
            "flag_days_employed_anomaly": flag(
                f"days_employed = {DAYS_EMPLOYED_SENTINEL}"
            ),
            **{
                name: f"{days} / {literal(-DAYS_PER_YEAR)}"
                for name, days in _YEAR_FEATURE_SOURCES.items()
            },
            **LOAN_BURDEN_RATIOS,
        },
    )
    existing_cols = set(derived.columns)
    extra_exprs = {
        f"flag_{c}_null": flag(f"{c} IS NULL")
        for c in _MISSING_FLAG_COLUMNS
        if c in existing_cols
    }
    if score_cols := [name for name in EXT_SOURCE_COLUMNS if name in existing_cols]:
        extra_exprs |= {
            f"ext_source_{name}": expr
            for name, expr in row_statistics(score_cols).items()
        }
    return with_sql_columns(derived, extra_exprs).drop(*_COLUMNS_TO_DROP)
