"""Data profiling and data quality audits for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.assembly import join_installment_features
from creditloom.features.installments import MONITORED_FEATURES, installment_features
from creditloom.features.store import summarise_history
from creditloom.jobs.ingest import narrow_tables
from creditloom.operators import integrity, profiling
from creditloom.operators.frames import numeric_columns, union_all, union_with_label
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import (
    CLIENT_KEY,
    CONTRACT_KEY,
    CREDIT_KEY,
    HISTORY_TABLES,
    LABEL,
    SOURCE_TABLES,
    TRAINING_TABLES,
)
from creditloom.sources.scratch import cut_lineage, scratch_folder

CONTRACT_TABLES = ("installments_payments", "pos_cash_balance", "credit_card_balance")
CLIENT_TABLES = ("bureau", "previous_application", *CONTRACT_TABLES)
MONEY_TABLES = (
    "bureau",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
)

# Each entry is (table, date offset column, account key).
DATED_HISTORY = (
    ("bureau", "days_credit", CREDIT_KEY),
    ("bureau_balance", "months_balance", CREDIT_KEY),
    ("previous_application", "days_decision", CONTRACT_KEY),
    ("installments_payments", "days_instalment", CONTRACT_KEY),
    ("installments_payments", "days_entry_payment", CONTRACT_KEY),
    ("pos_cash_balance", "months_balance", CONTRACT_KEY),
    ("credit_card_balance", "months_balance", CONTRACT_KEY),
)


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and null rate of each source table."""
    return profiling.null_profile(SourceCatalog(spark, data_dir).require(SOURCE_TABLES))


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, spread, exact quartiles and outliers for each numeric training column."""
    applications = SourceCatalog(spark, data_dir)["application_train"]
    return profiling.numeric_profile(
        applications, numeric_columns(applications, [CLIENT_KEY, LABEL])
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repaid and defaulted loans in the training set."""
    return profiling.class_balance(SourceCatalog(spark, data_dir)["application_train"])


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training applications missing each monitored installment feature."""
    sources = SourceCatalog(spark, data_dir)
    features = installment_features(sources["installments_payments"])
    joined = join_installment_features(
        sources["application_train"].select(CLIENT_KEY), features
    )
    return profiling.null_coverage(joined, MONITORED_FEATURES)


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source tables downcast to the smallest numeric types, and report those types."""
    return narrow_tables(spark, data_dir, scratch_folder(spark, "narrowed"))


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw tables and summaries for join fan-out on applications; raise if a summary fails."""
    sources = SourceCatalog(spark, data_dir).require(TRAINING_TABLES)
    summaries = summarise_history(sources)
    candidates = {**{name: sources[name] for name in CLIENT_TABLES}, **summaries}
    report = cut_lineage(
        integrity.grain_report(sources["application_train"], candidates, CLIENT_KEY)
    )
    integrity.require_grain(report, list(summaries))
    return report


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows and keys for each foreign key relationship."""
    sources = SourceCatalog(spark, data_dir).require(SOURCE_TABLES)
    applicants = union_all(
        sources[f"application_{split}"].select(CLIENT_KEY)
        for split in ("train", "test")
    )
    relationships = (
        (applicants, CLIENT_TABLES, CLIENT_KEY),
        (sources["bureau"], ("bureau_balance",), CREDIT_KEY),
        (sources["previous_application"], CONTRACT_TABLES, CONTRACT_KEY),
    )
    return union_all(
        integrity.orphan_report(parent, {name: sources[name] for name in children}, key)
        for parent, children, key in relationships
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date column, count the history rows dated on or after the application date."""
    sources = SourceCatalog(spark, data_dir).require(HISTORY_TABLES)
    return union_all(
        integrity.leakage_report(sources[table], offset_column, account_key).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, offset_column, account_key in DATED_HISTORY
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the amount columns in the history tables."""
    reports = {
        name: profiling.approximate_percentiles(
            df, [column for column in df.columns if column.startswith("amt_")]
        )
        for name, df in SourceCatalog(spark, data_dir).require(MONEY_TABLES).items()
    }
    return union_with_label(reports, "table_name")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of every source column."""
    tables = SourceCatalog(spark, data_dir).require(SOURCE_TABLES)
    reports = {
        name: profiling.approximate_cardinality(df) for name, df in tables.items()
    }
    return union_with_label(reports, "table_name")
