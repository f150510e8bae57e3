"""Full export and incremental refresh of the installment features."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.assembly import join_installment_features
from creditloom.features.installments import (
    ALL_FEATURES,
    HAS_INSTALLMENT_NUMBER,
    MONITORED_FEATURES,
    aggregate_payments_by_installment,
    installment_features,
    summarise_installments,
)
from creditloom.operators.frames import collect_timestamp_literal
from creditloom.operators.horizons import Statistic, names
from creditloom.operators.joins import recompute_keys
from creditloom.operators.profiling import null_coverage
from creditloom.parallel import map_concurrently
from creditloom.sources.catalog import SourceCatalog, require_columns
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import KeyedTable, Table

FEATURE_TABLE = "installment_features"


def export_installment_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Export the 53 per-client features, the joined applications and a coverage report as CSV.

    Returns the joined DataFrames keyed by ``train`` and, if ``application_test`` exists, ``test``.
    """
    sources = SourceCatalog(spark, input_dir)
    datasets = ["train", "test"] if "application_test" in sources else ["train"]
    sources.require(
        ["installments_payments", *(f"application_{name}" for name in datasets)]
    )

    features_df = cut_lineage(installment_features(sources["installments_payments"]))
    joined_dfs = {
        name: join_installment_features(sources[f"application_{name}"], features_df)
        for name in datasets
    }
    outputs = {
        FEATURE_TABLE: features_df,
        "coverage": null_coverage(joined_dfs["train"], MONITORED_FEATURES),
        **{f"{name}_with_installments": df for name, df in joined_dfs.items()},
    }

    def write_output(name: str) -> None:
        Table(spark, f"{output_dir}/{name}", "csv").replace(outputs[name])

    map_concurrently(spark, write_output, outputs)
    return joined_dfs


def load_or_compute_features(
    sources: SourceCatalog, features_dir: str | None = None
) -> DataFrame:
    """Load exported features from ``features_dir``, which defaults to the input directory.

    If no export exists, compute the features from the payments without saving them.
    """
    feature_table = Table(
        sources.spark, f"{features_dir or sources.folder}/{FEATURE_TABLE}"
    )
    if feature_table.exists():
        return feature_table.read()
    return installment_features(sources["installments_payments"])


def refresh_installment_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally refresh the saved installment features through the latest payment load."""
    table = IncrementalInstallmentFeatures(spark, output_dir)
    table.refresh(SourceCatalog(spark, input_dir)["installments_payments"])
    return table.read()


def get_load_watermark(payments: DataFrame) -> str:
    """Return the max ``loaded_at`` of payments with an installment number as a SQL literal, or NULL."""
    return collect_timestamp_literal(
        payments.filter(HAS_INSTALLMENT_NUMBER), "max(loaded_at)"
    )


class IncrementalInstallmentFeatures:
    """A table of the 53 installment features, updated incrementally from payment loads."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._table = KeyedTable(
            spark, f"{output_dir}/live_{FEATURE_TABLE}", [CLIENT_KEY]
        )

    def refresh(self, payments: DataFrame) -> None:
        """Recompute features for clients in the latest load and any unprocessed loads.

        ``payments`` must contain the full history, since late-arriving payments affect earlier
        installments. The first call builds the table. Each refresh is an atomic, idempotent upsert.
        """
        payments = require_columns(
            payments, ["loaded_at"], "installments_payments"
        ).filter(HAS_INSTALLMENT_NUMBER)
        if not self._table.exists():
            self._table.replace(_build_features_with_load_metadata(payments))
            return
        stored_watermark = collect_timestamp_literal(
            self._table.read(), "max(last_load)"
        )
        new_payments_df = payments.filter(
            f"loaded_at = {get_load_watermark(payments)} OR loaded_at > {stored_watermark} OR {stored_watermark} IS NULL"
        )
        self._table.upsert(
            recompute_keys(
                payments,
                new_payments_df,
                CLIENT_KEY,
                _build_features_with_load_metadata,
            )
        )

    def read(self) -> DataFrame:
        """Return the features with a ``change_type`` showing how the latest load affected each row."""
        features_df = self._table.read()
        watermark = collect_timestamp_literal(features_df, "max(last_load)")
        change_type_expr = f"""
            CASE WHEN first_load = {watermark} THEN 'inserted'
                 WHEN last_load = {watermark} THEN 'updated' ELSE 'kept' END"""
        return features_df.selectExpr(
            CLIENT_KEY, f"{change_type_expr} AS change_type", *names(ALL_FEATURES)
        )


def _build_features_with_load_metadata(payments: DataFrame) -> DataFrame:
    installments_df = aggregate_payments_by_installment(
        payments, first_load="min(loaded_at)", last_load="max(loaded_at)"
    )
    load_statistics = (
        Statistic("first_load", "min", "first_load"),
        Statistic("last_load", "max", "last_load"),
    )
    return summarise_installments(installments_df, (*ALL_FEATURES, *load_statistics))
