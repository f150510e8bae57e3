"""Queries that ingest applications from CSV uploads and the form submission feed."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.store import SUMMARIES, FeatureStore, summarise_history
from creditloom.jobs.applicants import merge_submissions
from creditloom.jobs.uploads import (
    ingest_uploads,
    load_validated_uploads,
    screen_uploads,
)
from creditloom.operators.encoding import encode_within_scope
from creditloom.operators.joins import look_up
from creditloom.plans.layout import compact_forms, compact_history
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.scratch import scratch_folder
from creditloom.sources.uploads import ACCEPTED, extract_extra_fields


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result and record count, quarantining rejected files."""
    validated_df = screen_uploads(spark, data_dir, scratch_folder(spark, "uploads"))
    return validated_df.select("upload_id", "verdict", "n_records")


def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records from all accepted uploads to one typed applicant table and return it."""
    return compact_forms(
        ingest_uploads(spark, data_dir, scratch_folder(spark, "uploads"))
    )


def upload_fallback_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the extra string columns of accepted uploads, fitting the encoding per file."""
    extra_fields_df = extract_extra_fields(
        load_validated_uploads(spark, data_dir).filter(ACCEPTED)
    )
    return encode_within_scope(extra_fields_df, ["upload_id", "column_name"])


def applicant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each client's latest submission and return the current applicants."""
    return compact_forms(
        merge_submissions(spark, data_dir, scratch_folder(spark, "applicants"))
    )


def scoring_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each submission's history features in a feature store saved without card history."""
    sources = SourceCatalog(spark, data_dir)
    store = FeatureStore(spark, scratch_folder(spark, "feature-store"))
    store.save(
        summarise_history(sources, [name for name in SUMMARIES if name != "cc_agg"])
    )
    history = store.load()
    submissions_df = (
        sources["application_intake"].select("intake_id", CLIENT_KEY).distinct()
    )
    return compact_history(
        look_up(submissions_df, history, CLIENT_KEY, ["intake_id"]), history
    )
