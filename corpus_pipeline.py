"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are written to Parquet and read
back, so a lost executor or an interrupted job requires recomputing at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import InputError
from creditloom.llm import queries
from creditloom.llm.rows import get_unused_column_name
from creditloom.llm.secret_scan import redact_secrets
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.operators.frames import create_local_df, ensure_min_parallelism
from creditloom.session import session_builder
from creditloom.sources import files
from creditloom.sources.scratch import scratch_folder
from creditloom.sources.tables import Table

INPUT_TABLES = ("documents", "labels")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.SCORE_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``; clean rows are unchanged."""
    original_length_col = get_unused_column_name(docs, "length")
    text_length = F.length("text").cast("bigint")
    n_chars = F.when(text_length != F.col(original_length_col), text_length).otherwise(
        F.col("n_chars")
    )
    redacted = redact_secrets(docs.withColumn(original_length_col, text_length))
    return redacted.withColumn("n_chars", n_chars).drop(original_length_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order documents using the default source mix; each appears 0 to 2 times."""
    return queries.build_default_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents, pack them into sequences and return the sequence segments."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, working under ``spark.checkpoint.dir``."""
    return _run_stages(spark, sf_dir, scratch_folder(spark, "corpus"))


def build(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write one table per stage to ``output_dir`` and return the last one.

    Stages completed by a previous run in ``output_dir`` are skipped. Raises ``InputError`` if
    that run used different input tables.
    """
    _write_or_validate_input_manifest(spark, input_dir, f"{output_dir}/inputs.json")
    return _run_stages(spark, input_dir, output_dir)


def row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the output row count for each stage of a completed run."""
    counts = (
        (name, Table(spark, f"{output_dir}/{name}").read().count())
        for name, _ in STAGES
    )
    return create_local_df(spark, counts, "stage string, n_rows bigint")


def _run_stages(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    docs = queries.read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_dir}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, ensure_min_parallelism(docs), input_dir))
        docs = stage_table.read()
    return docs


def _write_or_validate_input_manifest(
    spark: SparkSession, input_dir: str, path: str
) -> None:
    fingerprints = {
        name: files.get_path_fingerprint(spark, f"{input_dir}/{name}.parquet")
        for name in INPUT_TABLES
    }
    if not files.exists(spark, path):
        files.write_json(spark, path, fingerprints)
    elif files.read_json(spark, path) != fingerprints:
        raise InputError(
            f"{path} records other input tables; give a new run a folder of its own."
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="folder for the stages' tables")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    build(spark, args.input, args.output)
    row_counts(spark, args.output).show()


if __name__ == "__main__":
    main()
