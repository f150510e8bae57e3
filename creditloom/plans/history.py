"""Features and reports from the clients' credit, payment and card histories."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import bureau, contracts, installments, payments, snapshots
from creditloom.features.backfill import BACKFILLED_SUMMARIES
from creditloom.features.store import summarise_history
from creditloom.jobs.installments import (
    IncrementalInstallmentFeatures,
    export_installment_features,
    get_load_watermark,
)
from creditloom.jobs.training import backfill_features, build_feature_store
from creditloom.operators.frames import union_all
from creditloom.operators.horizons import names
from creditloom.operators.joins import join_one_to_one
from creditloom.plans.layout import (
    compact_forms,
    compact_history,
    pack_into_arrays,
    union_datasets,
)
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, CONTRACT_KEY
from creditloom.sources.scratch import scratch_folder


def bureau_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau credit with the flags and debt ratios used in client-level features."""
    return bureau.with_credit_metrics(SourceCatalog(spark, data_dir)["bureau"])


def distinct_credit_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit-to-client bridge table used to join the monthly bureau statuses."""
    return bureau.get_credit_owners(SourceCatalog(spark, data_dir)["bureau"])


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's bureau credits: count, age, arrears and debt."""
    return bureau.summarise_credits(SourceCatalog(spark, data_dir)["bureau"])


def bureau_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past monthly bureau statuses as severity levels, joined to their clients."""
    sources = SourceCatalog(spark, data_dir)
    return bureau.build_status_history(sources["bureau_balance"], sources["bureau"])


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's bureau arrears over the last 3, 6 and 12 months."""
    sources = SourceCatalog(spark, data_dir)
    return bureau.summarise_arrears(sources["bureau_balance"], sources["bureau"])


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-to-month delinquency transition matrix for bureau credits."""
    return bureau.compute_roll_rates(SourceCatalog(spark, data_dir)["bureau_balance"])


def previous_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application with its outcome flags and offered-to-requested ratio."""
    return contracts.with_outcome_metrics(
        SourceCatalog(spark, data_dir)["previous_application"]
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outcomes and amounts of each client's previous applications."""
    return contracts.summarise_previous(
        SourceCatalog(spark, data_dir)["previous_application"]
    )


def contract_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous contract with its aggregated payments and snapshots."""
    sources = SourceCatalog(spark, data_dir)
    return contracts.build_contract_rollup(
        sources["previous_application"],
        sources["installments_payments"],
        sources["pos_cash_balance"],
        sources["credit_card_balance"],
    )


def payment_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its delay, payment ratio and underpayment."""
    return payments.with_payment_metrics(
        SourceCatalog(spark, data_dir)["installments_payments"]
    )


def latest_payments_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest 12 payments by due date."""
    return payments.get_latest_payments(
        SourceCatalog(spark, data_dir)["installments_payments"]
    ).select(
        *(
            CLIENT_KEY,
            "recency",
            "row_seq",
            CONTRACT_KEY,
            "days_instalment",
            "delay_days",
        ),
        *("payment_ratio", "amt_underpaid", "is_late", "is_very_late", "flag_pay_null"),
    )


def recent_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay, underpayment and trends over each client's latest 3, 6 and 12 payments."""
    return payments.summarise_payments(
        SourceCatalog(spark, data_dir)["installments_payments"]
    )


def rolling_lateness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's trailing 90-day payment metrics as of 12 monthly cutoffs."""
    return payments.compute_lateness_at_cutoffs(
        SourceCatalog(spark, data_dir)["installments_payments"]
    )


def collapse_split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per installment, with lateness and underpayment metrics."""
    installments_df = installments.aggregate_payments_by_installment(
        SourceCatalog(spark, data_dir)["installments_payments"]
    )
    return installments.with_installment_metrics(installments_df)


def installment_lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late payment, early payment and underpayment over each client's full history."""
    installments_df = installments.aggregate_payments_by_installment(
        SourceCatalog(spark, data_dir)["installments_payments"]
    )
    return installments.summarise_installments(
        installments_df, installments.LIFETIME_FEATURES
    )


def installment_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness and underpayment for installments due in the last 90, 180 and 360 days."""
    installments_df = installments.aggregate_payments_by_installment(
        SourceCatalog(spark, data_dir)["installments_payments"]
    )
    return installments.summarise_installments(
        installments_df, installments.WINDOW_FEATURES
    )


def installment_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the installment export and return the applications joined with their 53 features."""
    datasets = export_installment_features(
        spark, data_dir, scratch_folder(spark, "installments")
    )
    applications = compact_forms(union_datasets(datasets.get, list(datasets)))
    return pack_into_arrays(
        applications, {"window_features": names(installments.WINDOW_FEATURES)}
    )


def installment_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write installment features for earlier loads, then incrementally merge the latest load."""
    payments_df = SourceCatalog(spark, data_dir)["installments_payments"]
    feature_table = IncrementalInstallmentFeatures(
        spark, scratch_folder(spark, "installments")
    )
    feature_table.refresh(
        payments_df.filter(f"loaded_at < {get_load_watermark(payments_df)}")
    )
    feature_table.refresh(payments_df)
    return feature_table.read()


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days past due and trends over each client's latest 3, 6 and 12 loan snapshots."""
    return snapshots.summarise_loans(SourceCatalog(spark, data_dir)["pos_cash_balance"])


def card_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly card snapshot with its utilisation and payment-to-minimum-due ratio."""
    return snapshots.with_card_metrics(
        SourceCatalog(spark, data_dir)["credit_card_balance"]
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's latest 3, 6 and 12 card snapshots: utilisation, arrears, payments."""
    return snapshots.summarise_cards(
        SourceCatalog(spark, data_dir)["credit_card_balance"]
    )


def card_month_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card use and cash withdrawals per client in the last 3, 6 and 12 calendar months."""
    return snapshots.summarise_card_months(
        SourceCatalog(spark, data_dir)["credit_card_balance"]
    )


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's spells of consecutive months past due on any loan or card."""
    sources = SourceCatalog(spark, data_dir)
    return snapshots.find_past_due_spells(
        sources["pos_cash_balance"], sources["credit_card_balance"]
    )


def history_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six history summaries as gzip CSV, then reload and join them on the client key."""
    store_dir = scratch_folder(spark, "feature-store")
    summaries = build_feature_store(spark, data_dir, store_dir, "csv.gz").load()
    clients = union_all(
        summary.select(CLIENT_KEY) for summary in summaries.values()
    ).distinct()
    return compact_history(join_one_to_one(clients, summaries, CLIENT_KEY), summaries)


def history_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time contract history features for each previous application."""
    backfilled = backfill_features(spark, data_dir, scratch_folder(spark, "backfill"))
    summaries = summarise_history(SourceCatalog(spark, data_dir), BACKFILLED_SUMMARIES)
    return compact_history(backfilled, summaries)
