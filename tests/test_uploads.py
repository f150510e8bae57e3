"""Test upload validation and ingestion against a pure-Python reference implementation."""

import pyarrow as pa
import pytest

from creditloom.jobs.uploads import ingest_uploads
from creditloom.plans import intake
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import REQUIRED_FORM_COLUMNS
from creditloom.sources.tables import Table
from creditloom.sources.uploads import ACCEPTED, validate_uploads
from tests.support import (
    index_by_key,
    day,
    physical_plan,
    read_table,
    collect_records,
    make_source_table,
    write_tables,
)
from tests.upload_rules import NUMBER_PATTERN, read_upload, cast_to_form_schema

HEADER = ",".join(REQUIRED_FORM_COLUMNS)
RECORD = "1,-9000,365243,-1,-1,1e3,.5,5.,+2,NA"

# Synthetic CSV contents mapped to their expected verdicts. Most are intentionally invalid.
EDGE_CASE_FILES = {
    None: "empty",
    "": "empty",
    "\ufeff\r\n\n": "empty",
    f"{HEADER}\n\n": "empty",
    f"{HEADER.upper()}\n{RECORD}": "missing_column",
    f" {HEADER}\n{RECORD},too,many": "missing_column",
    f"{HEADER}\n{RECORD},": "malformed",
    f'{HEADER},note\n{RECORD},"open\nclosed"': "malformed",
    f'{HEADER},note\nwords\n{RECORD},"a""': "malformed",
    f'{HEADER},"note\n{RECORD}': "malformed",
    f"{HEADER}\n{RECORD}\n1.0": "bad_number",
    f"{HEADER}\n9223372036854775808": "bad_number",
    **{
        f"{HEADER}\n1,{text}": "bad_number"
        for text in (" 1", "1d", "inf", ".", "1e", "٣", "na")
    },
    f"\ufeff\n{HEADER}\r\n\r\n-9223372036854775808\r\n,\r\n": "accepted",
    f'"code_gender",{HEADER},code_gender,amt_credit\n"NA",7,"1.5"\n" F ",{RECORD},M,x': "accepted",
    f'{HEADER},occupation_type\n{RECORD},"a ""b"", c"\n{RECORD},5" disk\n{RECORD},""""': "accepted",
    f'{HEADER},occupation_type\n{RECORD},"{'a,""' * 20_000}"': "accepted",
    f"{HEADER},,code,code,n\n{RECORD},x,07,z,1\n{RECORD},,Ｚ\n{RECORD},X,🚚,y,NA\n1": "accepted",
}


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory, medium_dir) -> str:
    edge_case_uploads = make_source_table(
        "application_uploads",
        (
            {
                "upload_id": -index,
                "file_name": "odd.csv",
                "received_at": day(1),
                "csv_text": text,
            }
            for index, text in enumerate(EDGE_CASE_FILES)
        ),
    )
    base_uploads = read_table(medium_dir, "application_uploads").cast(
        edge_case_uploads.schema
    )
    uploads = pa.concat_tables([base_uploads, edge_case_uploads])
    return write_tables(tmp_path_factory.mktemp("uploads"), application_uploads=uploads)


@pytest.fixture(scope="module")
def expected(uploads_dir) -> dict[int, tuple[str, list[dict]]]:
    uploads = collect_records(read_table(uploads_dir, "application_uploads"))
    return {upload["upload_id"]: read_upload(upload["csv_text"]) for upload in uploads}


def test_verdicts_and_record_counts(spark, uploads_dir, expected):
    actual = index_by_key(intake.upload_validation(spark, uploads_dir), "upload_id")
    assert [actual[-index]["verdict"] for index in range(len(EDGE_CASE_FILES))] == [
        *EDGE_CASE_FILES.values()
    ]
    assert {key: (row["verdict"], row["n_records"]) for key, row in actual.items()} == {
        key: (verdict, len(rows)) for key, (verdict, rows) in expected.items()
    }


def test_verdict_filter_does_not_reparse_csv(spark, uploads_dir, capsys):
    validated_df = validate_uploads(
        SourceCatalog(spark, uploads_dir)["application_uploads"]
    )
    plans = [
        physical_plan(df, capsys)
        for df in (validated_df, validated_df.filter(ACCEPTED))
    ]
    assert plans[0].count("split(") == plans[1].count("split(")


def test_ingest_casts_records_and_quarantines_invalid_files(
    spark, uploads_dir, expected, tmp_path
):
    loaded = index_by_key(
        ingest_uploads(spark, uploads_dir, str(tmp_path)), "upload_id", "record_no"
    )
    assert loaded == {
        (key, record_no): {
            "upload_id": key,
            "record_no": record_no,
            **cast_to_form_schema(record),
        }
        for key, (verdict, rows) in expected.items()
        for record_no, record in enumerate(rows, 1)
        if verdict == "accepted"
    }
    quarantine_df = (
        Table(spark, str(tmp_path / "quarantine")).read().select("upload_id", "verdict")
    )
    assert dict(quarantine_df.collect()) == {
        key: verdict for key, (verdict, _) in expected.items() if verdict != "accepted"
    }


def test_extra_string_columns_are_label_encoded_per_file(spark, uploads_dir, expected):
    expected_rows = set()
    for key, (verdict, rows) in expected.items():
        for name in (
            rows[0].keys() - cast_to_form_schema({}).keys()
            if verdict == "accepted"
            else ()
        ):
            if any(
                row[name] and not NUMBER_PATTERN.fullmatch(row[name]) for row in rows
            ):
                labels = [row[name] or "nan" for row in rows]
                encode = sorted(set(labels)).index
                expected_rows |= {
                    (key, n, name, label, encode(label))
                    for n, label in enumerate(labels, 1)
                }
    encoded_rows = intake.upload_fallback_encoding(spark, uploads_dir).collect()
    assert sorted(map(tuple, encoded_rows)) == sorted(expected_rows)
