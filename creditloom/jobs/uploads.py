"""Jobs for uploaded CSV files. Invalid files are quarantined in full without blocking the rest."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.training_run import TrainingRun
from creditloom.operators.decisions import decision_mix
from creditloom.operators.frames import aggregate_by, ensure_min_parallelism
from creditloom.parallel import run_concurrently
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import Table
from creditloom.sources.uploads import (
    ACCEPTED,
    REJECTED,
    with_header_line,
    validate_uploads,
    parse_upload_records,
)
from creditloom.sources.versions import VersionedFolder

_RECORD_KEY = ("upload_id", "record_no")


def load_validated_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate ``application_uploads`` and checkpoint the result for downstream reuse."""
    uploads = ensure_min_parallelism(
        SourceCatalog(spark, input_dir)["application_uploads"]
    )
    return cut_lineage(validate_uploads(uploads))


def screen_uploads(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate all files; write rejected files and their validation results to ``quarantine``."""
    validated_df = load_validated_uploads(spark, input_dir)
    Table(spark, f"{output_dir}/quarantine").replace(validated_df.filter(REJECTED))
    return validated_df


def ingest_uploads(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate the uploads and write the records from accepted files to one typed table."""
    accepted_df = screen_uploads(spark, input_dir, output_dir).filter(ACCEPTED)
    return Table(spark, f"{output_dir}/applicants").replace(
        parse_upload_records(accepted_df)
    )


def score_uploads(
    spark: SparkSession,
    input_dir: str,
    run_dir: str,
    output_dir: str,
    separate_files: bool = False,
) -> DataFrame:
    """Validate and score the uploads; write each file's scored CSV and decision distribution.

    The output preserves the original lines and columns, and appends probability and decision. As
    in the input, each file is stored as one table row (in ``scored_uploads``) to avoid the small
    files problem with millions of uploads. ``separate_files`` also writes one file per upload.
    """
    run = TrainingRun(spark, run_dir)
    bundle, validated_df = run_concurrently(
        spark, run.load_bundle, lambda: screen_uploads(spark, input_dir, output_dir)
    )
    accepted_df = validated_df.filter(ACCEPTED)
    passthrough_cols = [
        *_RECORD_KEY,
        "line",
        CLIENT_KEY,
        "amt_income_total",
        "amt_credit",
        "amt_annuity",
    ]
    records = cut_lineage(parse_upload_records(accepted_df, lines=True))
    scored_df = cut_lineage(
        bundle.score(records, run.store.load(), _RECORD_KEY, passthrough_cols)
    )
    decisions_by_file = decision_mix(scored_df, ["upload_id"])
    files_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/scored_uploads").replace(
            _reassemble_files(accepted_df, scored_df)
        ),
        lambda: Table(spark, f"{output_dir}/decision_mix", "csv").replace(
            decisions_by_file
        ),
    )
    if separate_files:
        _write_separate_files(files_df, f"{output_dir}/scored_files")
    return scored_df.drop("line")


def _reassemble_files(accepted_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Rebuild each file's CSV text. Its lines are safe to collect as they arrived in one value."""
    headers = with_header_line(accepted_df).selectExpr(
        "upload_id",
        "file_name",
        "0 AS record_no",
        "concat(line, ',probability,decision') AS line",
    )
    records = scored_df.selectExpr(
        *_RECORD_KEY, "concat_ws(',', line, probability, decision) AS line"
    )
    sorted_lines = "sort_array(collect_list((record_no, line))).line"
    return aggregate_by(
        headers.unionByName(records, allowMissingColumns=True),
        ["upload_id"],
        {
            "file_name": "max(file_name)",
            "csv_text": f"array_join({sorted_lines}, chr(10))",
        },
    )


def _write_separate_files(files_df: DataFrame, output_dir: str) -> None:
    versions = VersionedFolder(files_df.sparkSession, output_dir)
    path = versions.next_path()
    ensure_min_parallelism(files_df.select("upload_id", "csv_text")).write.partitionBy(
        "upload_id"
    ).text(path)
    versions.finish(path, {"format": "csv"})
