"""Portfolio reports on worsening payment behaviour and features associated with default."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.application import (
    clean_applications,
    nullify_employment_sentinel,
)
from creditloom.features.assembly import get_feature_names
from creditloom.features.bureau import get_clients_with_statuses
from creditloom.features.store import summarise_history
from creditloom.functions.sql import literal
from creditloom.models.logistic import fit_logistic_regression
from creditloom.operators import correlation, default_rates
from creditloom.operators.drift import population_stability
from creditloom.operators.frames import numeric_columns, text_columns
from creditloom.operators.joins import join_one_to_one
from creditloom.plans.layout import union_datasets
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, LABEL, TRAINING_TABLES

LEADING_FEATURES = (
    "annuity_credit_ratio",
    "bureau_debt_ratio_mean",
    "inst_delay_trend",
)

# A delay trend must exceed this threshold to rule out floating-point rounding error.
MIN_TREND = 1e-6
# Minimum absolute correlation and pairwise non-null row count to flag two columns as redundant.
REDUNDANT_CORRELATION = 0.9
MIN_SHARED_ROWS = 30


def worsening_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants with rising payment delays, and their annuity and bureau debt ratios."""
    sources = SourceCatalog(spark, data_dir)
    applications_df = union_datasets(lambda dataset: sources[f"application_{dataset}"])
    return (
        _with_key_features(applications_df, sources)
        .filter(f"inst_delay_trend > {literal(MIN_TREND)}")
        .select(
            *(
                "dataset",
                CLIENT_KEY,
                "inst_delay_mean_3m",
                "inst_delay_mean_12m",
                "inst_delay_trend",
            ),
            *("annuity_credit_ratio", "bureau_debt_ratio_mean"),
        )
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate, lift and loss per categorical value in the training applications."""
    applications_df = SourceCatalog(spark, data_dir)["application_train"]
    return default_rates.by_category(applications_df, text_columns(applications_df))


def default_rate_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates for missing and non-missing values of each application column."""
    applications_df = nullify_employment_sentinel(
        SourceCatalog(spark, data_dir)["application_train"]
    )
    return default_rates.by_missingness(
        applications_df, get_feature_names(applications_df)
    )


def default_rate_by_feature_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by decile for the three leading engineered features."""
    sources = SourceCatalog(spark, data_dir)
    features_df = _with_key_features(sources["application_train"], sources)
    return default_rates.by_decile(features_df, LEADING_FEATURES)


def thin_file_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by available history sources, including applicants with none."""
    sources = SourceCatalog(spark, data_dir).require(TRAINING_TABLES)
    history_tables = {
        "has_bureau": sources["bureau"],
        "has_bureau_months": get_clients_with_statuses(
            sources["bureau_balance"], sources["bureau"]
        ),
        "has_previous": sources["previous_application"],
        "has_payments": sources["installments_payments"],
        "has_pos": sources["pos_cash_balance"],
        "has_card": sources["credit_card_balance"],
    }
    return default_rates.by_presence(sources["application_train"], history_tables)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-null counts and target correlations for the risk model's 232 numeric features."""
    sources = SourceCatalog(spark, data_dir).require(TRAINING_TABLES)
    cleaned_df = clean_applications(sources["application_train"])
    features_df = join_one_to_one(cleaned_df, summarise_history(sources), CLIENT_KEY)
    return correlation.label_correlations(
        features_df, numeric_columns(features_df, [CLIENT_KEY, LABEL])
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated pairs of numeric columns in the training applications."""
    applications_df = SourceCatalog(spark, data_dir)["application_train"]
    columns = numeric_columns(applications_df, [CLIENT_KEY, LABEL])
    return correlation.pairwise_correlations(applications_df, columns).filter(
        f"n_rows >= {MIN_SHARED_ROWS} AND abs(correlation) >= {literal(REDUNDANT_CORRELATION)}"
    )


def applicant_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's population stability index between training and new applicants."""
    sources = SourceCatalog(spark, data_dir)
    test_df = sources["application_test"]
    return population_stability(
        sources["application_train"], test_df, get_feature_names(test_df)
    )


def logistic_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seven-feature logistic regression for default risk and return its coefficients."""
    sources = SourceCatalog(spark, data_dir)
    return fit_logistic_regression(
        _with_key_features(sources["application_train"], sources)
    )


def _with_key_features(applications_df: DataFrame, sources: SourceCatalog) -> DataFrame:
    history = summarise_history(sources, ["inst_agg", "bureau_agg"])
    return join_one_to_one(clean_applications(applications_df), history, CLIENT_KEY)
