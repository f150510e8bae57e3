"""Streaming ingestion of uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.frames import aggregate_by
from creditloom.operators.ordering import first_row_per_key
from creditloom.parallel import run_concurrently
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import BucketedTable, Table
from creditloom.sources.uploads import (
    ACCEPTED,
    REJECTED,
    validate_uploads,
    parse_upload_records,
)
from creditloom.streaming.job import StreamingJob, batch_partitions

# Files are deduplicated by name and content. Hashing each part first distinguishes null from empty.
_FILE_KEY = "sha2(concat_ws(':', sha2(file_name, 256), sha2(csv_text, 256)), 256)"


class UploadIntake(StreamingJob):
    """Deduplicates uploads, loads each valid file's records once and quarantines invalid files.

    ``files`` lists every distinct file and is written last in a micro-batch. Until then, a replay
    treats the same files as new and skips any appends that were already committed.
    """

    source = "application_uploads"
    output_mode = "append"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.files = BucketedTable(spark, f"{output_dir}/files", ["file_key"])
        self.applicants = Table(spark, f"{output_dir}/applicants")
        self.quarantine = Table(spark, f"{output_dir}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(f"{_FILE_KEY} AS file_key", "*")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upload_counts_df = batch_df.selectExpr(
            "file_key", "file_name", "upload_id AS first_upload_id", "1L AS n_copies"
        )
        new_df = first_row_per_key(batch_df, ["file_key"], "upload_id")
        if self.files.exists():
            existing_df = cut_lineage(self.files.look_up(batch_df))
            new_df = new_df.join(existing_df, "file_key", "left_anti")
            upload_counts_df = upload_counts_df.unionByName(
                existing_df, allowMissingColumns=True
            )

        # Validation is CPU-heavy relative to the input size, so repartition across all cores.
        repartitioned_df = new_df.repartition(batch_partitions(self.spark), "file_key")
        validated_df = cut_lineage(validate_uploads(repartitioned_df))
        records_df = parse_upload_records(validated_df.filter(ACCEPTED), "file_key")
        run_concurrently(
            self.spark,
            lambda: self.applicants.append(records_df, batch_id),
            lambda: self.quarantine.append(validated_df.filter(REJECTED), batch_id),
        )
        verdicts_df = validated_df.select("file_key", "file_name", "verdict")
        updates_df = aggregate_by(
            upload_counts_df.unionByName(verdicts_df, allowMissingColumns=True),
            ["file_key", "file_name"],
            {
                "first_upload_id": "min(first_upload_id)",
                "n_copies": "sum(n_copies)",
                "verdict": "max(verdict)",
            },
        )
        self.files.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Return one row per distinct file, with its record count in the applicants table."""
        record_counts_df = aggregate_by(
            self.applicants.read(), ["file_key"], {"n": "count(*)"}
        )
        return (
            self.files.read()
            .join(record_counts_df, "file_key", "left")
            .selectExpr(
                "first_upload_id",
                "file_name",
                "n_copies",
                "verdict",
                "coalesce(n, 0) AS n_loaded",
            )
        )
