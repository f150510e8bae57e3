"""Tests for sketch error bounds and the accuracy of pairwise correlations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pytest import approx
from creditloom.operators.correlation import pairwise_correlations
from creditloom.plans import data_quality
from tests.support import index_by_key, read_table, collect_records


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, messy_dir):
    report = collect_records(data_quality.approx_column_quantiles(spark, messy_dir))
    assert len(report) == 15 * 7
    for row in report:
        column = read_table(messy_dir, row["table_name"])[row["column_name"]]
        values = np.sort(column.drop_null().to_numpy())
        start, end = (
            np.searchsorted(values, row["estimate"], side) for side in ("left", "right")
        )
        tolerance = 0.001 * len(values) + 1
        assert row["n_values"] == len(values)
        assert start < end
        assert (
            start + 1 - tolerance <= len(values) * row["pct"] / 100 <= end + tolerance
        )


def test_approx_cardinality_is_within_tolerance_for_every_column(spark, messy_dir):
    report = index_by_key(
        data_quality.approx_column_cardinality(spark, messy_dir),
        "table_name",
        "column_name",
    )
    tables = {
        name: read_table(messy_dir, name)
        for name in {table_name for table_name, _ in report}
    }
    assert len(report) == sum(table.num_columns for table in tables.values())
    for (table_name, column_name), row in report.items():
        column = tables[table_name][column_name]
        assert row["n_values"] == pc.count(column).as_py()
        n_distinct = len(set(column.drop_null().to_pylist()))
        assert row["distinct_estimate"] == approx(n_distinct, rel=0.04)


def test_pairwise_correlation_handles_large_offsets_nulls_and_constants(
    spark, configure
):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 100, 600).astype(float)
    constant_where_sparse_not_null = np.where(np.arange(600) % 7 == 0, 0.1, base)
    pdf = pd.DataFrame(
        {
            "base": base,
            "far": 1e12 - base + rng.integers(0, 30, 600),
            "flat": constant_where_sparse_not_null,
            "sparse": np.where(np.arange(600) % 7 == 0, base**2, np.nan),
            "absent": np.nan,
        }
    ).mask(rng.random((600, 5)) < 0.3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(4)

    pairs = index_by_key(pairwise_correlations(df, df.columns), "column_a", "column_b")
    assert ("flat", "sparse") not in pairs
    assert len(pairs) == 5
    for (a, b), row in pairs.items():
        non_null_pdf = pdf[[a, b]].dropna()
        assert row["n_rows"] == len(non_null_pdf)
        assert row["correlation"] == approx(
            (non_null_pdf - non_null_pdf.iloc[0]).corr()[a][b], abs=1e-6
        )
