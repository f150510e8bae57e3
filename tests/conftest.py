"""Shared fixtures for the Spark session and input data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import SparkSession

from creditloom.session import session_builder
from creditloom.sources.schemas import SCHEMAS
from tests.support import read_table, make_source_table, write_tables

# Tests are too short to benefit from the optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)

NON_NULLABLE_COLUMNS = {
    *(
        "sk_id_curr",
        "sk_id_bureau",
        "sk_id_prev",
        "row_seq",
        "target",
        "months_balance",
    ),
    *(
        "intake_id",
        "upload_id",
        "file_name",
        "submitted_at",
        "received_at",
        "loaded_at",
    ),
}
TABLES_ALLOWING_DUPLICATES = (
    "application_intake",
    "bureau",
    "bureau_balance",
    "previous_application",
)
# Synthetic strings that cover edge cases in quoting, escaping and sorting.
EDGE_CASE_STRINGS = (
    "",
    " ",
    "nan",
    "NA",
    "it's",
    'a "b", c',
    "${x}\\",
    "two\r\nlines",
    "Ｚ",
    "🚚",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    os.environ.setdefault("SPARK_SUBMIT_OPTS", FAST_JVM_OPTIONS)
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    builder = session_builder("creditloom tests").master("local[*]")
    session = builder.config(
        map={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    ).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator:
    """Override session configs for one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable partition coalescing and auto-broadcast joins to mimic plans for large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create an input folder in which every source table is empty."""
    tables = {name: make_source_table(name, []) for name in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, medium_dir) -> str:
    """Write shuffled sample tables with extra nulls, duplicate rows and edge-case strings."""
    rng = np.random.default_rng(7)
    tables = {
        name: _inject_dirty_data(name, read_table(medium_dir, name), rng)
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("messy"), **tables)


def _inject_dirty_data(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    # Rows with the same first-column value get the same changes, so duplicates stay identical.
    _, group_ids = np.unique(table[0].to_numpy(), return_inverse=True)
    if table_name == "bureau_balance":
        group_ids = np.arange(len(table))
    for index, field in enumerate(table.schema):
        if field.name in NON_NULLABLE_COLUMNS:
            continue
        random_draws = rng.random(len(table))[group_ids]
        values = pc.if_else(
            random_draws < 0.04, pa.scalar(None, field.type), table[index]
        )
        if field.type == pa.string() and field.name != "csv_text":
            edge_cases = pa.array(
                rng.choice(EDGE_CASE_STRINGS, len(table))[group_ids], pa.string()
            )
            values = pc.if_else(random_draws > 0.98, edge_cases, values)
        table = table.set_column(index, field, values)
    row_indices = np.arange(len(table))
    if table_name in TABLES_ALLOWING_DUPLICATES:
        row_indices = np.concatenate(
            [row_indices, rng.choice(row_indices, len(table) // 10)]
        )
    return table.take(rng.permutation(row_indices))
