"""Reference implementation of per-file upload validation using Python's csv module."""

import csv
import re

from creditloom.sources.schemas import APPLICATION_FORM, REQUIRED_FORM_COLUMNS

NULL_VALUES = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
INTEGER_PATTERN = re.compile(r"[+-]?\d+", re.ASCII)


def read_upload(csv_text: str | None) -> tuple[str, list[dict]]:
    """Return the validation verdict and records mapping column names to strings (None if missing)."""
    lines = [
        line
        for line in re.split(r"\r?\n", (csv_text or "").removeprefix("\ufeff"))
        if line
    ]
    if len(lines) < 2:
        return "empty", []
    header, *rows = (next(csv.reader([line])) for line in lines)
    padded_rows = (row + [""] * len(header) for row in rows)
    records = [
        {name: row[header.index(name)] for name in header} for row in padded_rows
    ]
    records = [
        {name: None if v in NULL_VALUES else v for name, v in row.items()}
        for row in records
    ]
    if not set(REQUIRED_FORM_COLUMNS) <= set(header):
        return "missing_column", records
    if any(map(_has_unclosed_quote, lines)) or any(
        len(row) > len(header) for row in rows
    ):
        return "malformed", records
    if not all(
        _is_parseable(name, value) for row in records for name, value in row.items()
    ):
        return "bad_number", records
    return "accepted", records


def cast_to_form_schema(record: dict) -> dict:
    """Cast a record to the application form schema, filling missing columns with None."""
    converters = {"bigint": int, "int": float, "double": float, "string": str}
    return {
        name: None if record.get(name) is None else converters[sql_type](record[name])
        for name, sql_type in APPLICATION_FORM.items()
    }


def _has_unclosed_quote(line: str) -> bool:
    return len(list(csv.reader([line, "next"]))) == 1


def _is_parseable(column: str, value: str | None) -> bool:
    if value is None or APPLICATION_FORM.get(column, "string") == "string":
        return True
    if column == "sk_id_curr":
        return bool(INTEGER_PATTERN.fullmatch(value)) and -(2**63) <= int(value) < 2**63
    return bool(NUMBER_PATTERN.fullmatch(value))
