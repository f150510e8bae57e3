"""Maintain the applicant table with the latest application for each client."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.ordering import first_row_per_key
from creditloom.parallel import run_concurrently
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.tables import KeyedTable


class ApplicantTable:
    """A table with one application per client and its submission metadata.

    ``change_type`` is relative to the initial load: ``kept``, ``updated`` or ``inserted``.
    The result is the same regardless of how the feed is batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.applicants = KeyedTable(spark, f"{output_dir}/applicants", [CLIENT_KEY])
        self.quarantine = KeyedTable(spark, f"{output_dir}/quarantine", ["intake_id"])

    def start_from(self, applications_df: DataFrame) -> None:
        """Initialise the table with the given applications if it does not exist."""
        if not self.applicants.exists():
            self.applicants.replace(
                applications_df.selectExpr(
                    "*",
                    "bigint(NULL) AS intake_id",
                    "timestamp(NULL) AS submitted_at",
                    "'kept' AS change_type",
                )
            )

    def merge(self, submissions_df: DataFrame) -> None:
        """Upsert each client's latest submission and quarantine those with a null client key."""
        null_key_df = first_row_per_key(
            submissions_df.filter(f"{CLIENT_KEY} IS NULL"), ["intake_id"], "received_at"
        )
        run_concurrently(
            self.spark,
            lambda: self.applicants.upsert(self._newer_forms(submissions_df)),
            lambda: self.quarantine.upsert(null_key_df),
        )

    def _newer_forms(self, submissions_df: DataFrame) -> DataFrame:
        latest_df = first_row_per_key(
            submissions_df.filter(f"{CLIENT_KEY} IS NOT NULL"),
            [CLIENT_KEY],
            "submitted_at DESC, intake_id DESC",
        )
        stored_df = self.applicants.read()
        stored_versions_df = stored_df.selectExpr(
            CLIENT_KEY, "(submitted_at, intake_id) AS held", "change_type AS was"
        )
        changes_df = (
            latest_df.join(stored_versions_df, CLIENT_KEY, "left")
            .filter("held.intake_id IS NULL OR (submitted_at, intake_id) > held")
            .selectExpr(
                "*", "IF(was <> 'inserted', 'updated', 'inserted') AS change_type"
            )
        )
        return changes_df.to(stored_df.schema)


def merge_submissions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge ``application_intake`` into the applicant table and return the updated table.

    The first run initialises it from ``application_test``. An interrupted run is safe to retry.
    """
    sources = SourceCatalog(spark, input_dir).require(
        ["application_test", "application_intake"]
    )
    table = ApplicantTable(spark, output_dir)
    table.start_from(sources["application_test"])
    table.merge(sources["application_intake"])
    return table.applicants.read()
