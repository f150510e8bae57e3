"""Tests for reading CSV exports. All inputs are synthetic, and some are deliberately malformed."""

import gzip
import re

import pytest
from pyspark.errors import PySparkException
from creditloom.operators.frames import create_local_df
from creditloom.sources.catalog import SourceCatalog, open_batch, read_source
from creditloom.sources.csv import read_csv_export, write_csv
from creditloom.sources.schemas import REQUIRED_FORM_COLUMNS, SCHEMAS, TableSchema
from tests.support import day, read_table

STATUS_HEADER = "sk_id_bureau,months_balance,status\n"


@pytest.mark.parametrize("line_break", ["\r\n", "\n", "\r", "\u2028"])
def test_csv_round_trip_is_lossless(spark, tmp_path, line_break):
    strings = [
        " padded ",
        'say "hi", ok',
        f"a{line_break}b",
        '"',
        "back\\slash",
        "#1",
        "é🚚",
        "None",
    ]
    numbers = [
        0.1 + 0.2,
        -1e-300,
        1.7976931348623157e308,
        None,
        0.0,
        5e-324,
        1e7,
        123456.789,
    ]
    rows = [(2**63 - 1, *pair, day(1 / 7)) for pair in zip(strings, numbers)] * 2
    schema = TableSchema(
        {"id": "bigint", "text": "string", "x": "double", "at": "timestamp"}
    )
    original_df = create_local_df(spark, rows, schema.ddl)
    write_csv(original_df.repartition(3), str(tmp_path / "export"))
    loaded_df = read_csv_export(spark, str(tmp_path / "export"), schema)
    assert sorted(loaded_df.collect(), key=str) == sorted(
        original_df.collect(), key=str
    )


def test_columns_are_matched_by_header_and_missing_values_become_null(spark, tmp_path):
    lines = [
        "\ufeffSTATUS,Note,MONTHS_BALANCE,SK_ID_BUREAU",
        '"two\r\nlines",x,-3.0,1',
        "na,,NA,2",
    ]
    lines += [
        f"{marker},,{marker},3"
        for marker in ("", '""', "N/A", "NaN", "nan", "NULL", "null")
    ]
    (tmp_path / "Bureau_Balance.csv").write_bytes("\r\n".join(lines).encode())
    loaded_df = SourceCatalog(spark, str(tmp_path))["bureau_balance"]
    assert loaded_df.columns == ["sk_id_bureau", "months_balance", "status", "note"]
    expected = [
        (1, -3, "two\r\nlines", "x"),
        (2, None, "na", None),
        *[(3, None, None, None)] * 7,
    ]
    assert [tuple(row) for row in loaded_df.collect()] == expected


def test_missing_row_numbers_are_assigned_in_file_order(spark, tmp_path, configure):
    header = "sk_id_prev,sk_id_curr,months_balance,sk_dpd,sk_dpd_def\n"
    lines = "".join(f"{index},1,-1,0,0\n" for index in range(3000))
    (tmp_path / "pos_cash_balance.csv").write_text(header + lines)
    configure("spark.sql.files.maxPartitionBytes", "4096")
    loaded_df = read_source(
        spark, str(tmp_path / "pos_cash_balance.csv"), "pos_cash_balance"
    )
    assert loaded_df.rdd.getNumPartitions() > 4
    assert [row.sk_id_prev for row in sorted(loaded_df.collect())] == list(range(3000))


def test_extra_application_column_types_are_inferred(spark, tmp_path):
    required_header = ",".join(REQUIRED_FORM_COLUMNS)
    text = f"{required_header},visits,channel\n{'1,' * 10}2.5,web\n{'2,' * 10}NA,7\n"
    (tmp_path / "today.csv.gz").write_bytes(gzip.compress(text.encode()))
    batch = open_batch(spark, str(tmp_path / "today.csv.gz"))
    assert batch.rows.dtypes[10:12] == [("visits", "double"), ("channel", "string")]


@pytest.mark.parametrize("text", ["12k", "1d", "Infinity", "1.250,50"])
def test_double_column_rejects_non_decimal_values(spark, tmp_path, text):
    (tmp_path / "x.csv").write_text(f'x\n"{text}"\n')
    with pytest.raises(PySparkException, match="unreadable double"):
        read_csv_export(
            spark, str(tmp_path / "x.csv"), TableSchema({"x": "double"})
        ).collect()


def test_csv_parsing_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    schema = SCHEMAS["credit_card_balance"]
    (tmp_path / "cards.csv").write_text(",".join(schema.types) + "\n")
    read_csv_export(spark, str(tmp_path / "cards.csv"), schema).explain("codegen")
    plan = capsys.readouterr().out
    assert "WholeStageCodegen subtrees" in plan
    assert all(
        int(size) <= 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)
    )
