"""Streaming plans that run each job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.modelling import saved_run
from creditloom.sources.scratch import scratch_folder
from creditloom.streaming.applications import DailyDecisions, LiveScoring
from creditloom.streaming.history import (
    InstallmentLedger,
    BureauArrears,
    RecentPayments,
)
from creditloom.streaming.uploads import UploadIntake


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each submission once on arrival and return its probability and decision."""
    run = saved_run(spark, data_dir)
    return LiveScoring(
        spark, data_dir, run.folder, scratch_folder(spark, "stream")
    ).catch_up()


def stream_daily_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed submissions into counts and credit volume by day and decision."""
    return DailyDecisions(spark, data_dir, scratch_folder(spark, "stream")).catch_up()


def stream_installment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the installment ledger incrementally from the payment stream."""
    return InstallmentLedger(
        spark, data_dir, scratch_folder(spark, "stream")
    ).catch_up()


def stream_recent_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's recent payment delay and its trend from the payment stream."""
    return RecentPayments(spark, data_dir, scratch_folder(spark, "stream")).catch_up()


def stream_bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's credit bureau arrears from the stream of monthly status reports."""
    return BureauArrears(spark, data_dir, scratch_folder(spark, "stream")).catch_up()


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads and report copies, validation status and loaded records per distinct file."""
    return UploadIntake(spark, data_dir, scratch_folder(spark, "stream")).catch_up()
