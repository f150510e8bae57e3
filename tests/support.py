"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=offset)


def make_source_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source's schema, filling omitted columns with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_source_df(
    spark: SparkSession, name: str, columns: str, *rows: Sequence
) -> DataFrame:
    """Build a source DataFrame from row tuples matching the space-separated `columns`."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return spark.createDataFrame(make_source_table(name, records))


def write_tables(input_dir: Path, **tables: pa.Table) -> str:
    """Write each table as a Parquet file in `input_dir` and return the directory path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def read_table(input_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{input_dir}/{name}.parquet")


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `input_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Return the records indexed by `key_cols`, asserting that each key is unique."""
    records = collect_records(table)
    records_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in records
    }
    assert len(records_by_key) == len(records), f"{key_cols} is repeated"
    return records_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        collect_records(actual.sort_by(sort_keys)),
        collect_records(expected.sort_by(sort_keys)),
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if differs(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in row {list(actual_row.values())[:3]}"


def differs(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) != len(wanted) or any(map(differs, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return not math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got != wanted


def pairwise_concordance(labels: Sequence[int], scores: Sequence[float]) -> np.ndarray:
    """Score each (defaulted, repaid) loan pair: 1 if the default ranks riskier, 0.5 if tied, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    default_scores = scores[labels == 1][:, None]
    repaid_scores = scores[labels == 0][None, :]
    return (default_scores > repaid_scores) + 0.5 * (default_scores == repaid_scores)


def brute_force_auc(rows: Iterable[Mapping], score_col: str = "probability") -> float:
    """Compute ROC-AUC by comparing every (defaulted, repaid) loan pair."""
    return pairwise_concordance(
        *zip(*((row["target"], row[score_col]) for row in rows))
    ).mean()


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
