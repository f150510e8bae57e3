"""CSV files of applicants that arrive as rows of a table, each with a header of its own.

A file is judged and parsed where its row lies, in JVM expressions, so the work spreads over the
cluster by file and needs no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from creditloom.functions import csv_text
from creditloom.functions.sql import alias_expressions, literal, literals, evaluate_once
from creditloom.sources.schemas import (
    APPLICATION_FORM,
    CLIENT_KEY,
    REQUIRED_FORM_COLUMNS,
)

ACCEPTED = "verdict = 'accepted'"
REJECTED = "verdict <> 'accepted'"

# An upload may write any number with decimals, so all but the client id are read as doubles.
RECORD_TYPES = {
    name: "double" if sql_type == "int" else sql_type
    for name, sql_type in APPLICATION_FORM.items()
}

_RECORD_LINES = "filter(lines, (line, index) -> index > 0)"


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add each file's ``verdict`` and ``n_records``. One bad record rejects its whole file.

    The verdict is the first that applies: ``empty``, ``missing_column``, ``malformed`` (an
    unclosed quote, or more fields than the header has), ``bad_number``, or else ``accepted``.
    """
    numeric = [name for name, sql_type in RECORD_TYPES.items() if sql_type == "double"]
    number = "get(record, place)"
    client = f"get(record, {_place(literal(CLIENT_KEY))})"
    verdict = f"""
        CASE
          WHEN n_records = 0 THEN 'empty'
          WHEN size(array_except(array({literals(REQUIRED_FORM_COLUMNS)}), header)) > 0
            THEN 'missing_column'
          WHEN exists(lines, line -> {csv_text.has_unclosed_quote("line")})
            OR exists(records, record -> size(record) > size(header)) THEN 'malformed'
          WHEN exists(records, record ->
                 {csv_text.is_present(client)} AND NOT {csv_text.is_bigint(client)})
            OR exists({_header_indices_expr(numeric)}, place -> exists(records, record ->
                 {csv_text.is_present(number)} AND NOT {csv_text.is_decimal(number)}))
            THEN 'bad_number'
          ELSE 'accepted'
        END"""
    parsed = _with_header(uploads).selectExpr(
        "*",
        "greatest(array_size(lines) - 1, 0) AS n_records",
        f"transform({_RECORD_LINES}, line -> {csv_text.split_fields('line')}) AS records",
    )
    return parsed.selectExpr(
        *uploads.columns, f"{evaluate_once(verdict)} AS verdict", "n_records"
    )


def parse_upload_records(
    files: DataFrame, file_id: str = "upload_id", lines: bool = False
) -> DataFrame:
    """The records of accepted files, typed and aligned to the columns of the application form.

    Columns that a file lacks are null, and its extra columns are dropped. ``record_no`` counts
    from 1. With ``lines``, ``line`` holds the record as written, padded to the header's width.
    """
    records = _explode_records(
        files, file_id, f"{_header_indices_expr(RECORD_TYPES)} AS places"
    )
    columns = {file_id: file_id, "record_no": "record_no"}
    if lines:
        columns["line"] = "concat(line, repeat(',', width - size(fields)))"
    for index, (name, sql_type) in enumerate(RECORD_TYPES.items()):
        text = csv_text.value_or_null(f"get(fields, get(places, {index}))")
        columns[name] = f"CAST({text} AS {sql_type})"
    return records.selectExpr(*alias_expressions(columns))


def extract_extra_fields(files: DataFrame, file_id: str = "upload_id") -> DataFrame:
    """One row per record and column that the application form lacks: ``column_name``, ``value``."""
    extras = (
        f"transform(array_except(header, array({literals(APPLICATION_FORM)})),"
        f" name -> struct(name AS column_name, {_place('name')} AS place)) AS extras"
    )
    return (
        _explode_records(files, file_id, extras)
        .selectExpr(file_id, "record_no", "fields", "inline(extras)")
        .selectExpr(
            file_id,
            "record_no",
            "column_name",
            f"{csv_text.value_or_null('get(fields, place)')} AS value",
        )
    )


def with_header_line(files: DataFrame) -> DataFrame:
    """Add each file's header as written, in ``line``."""
    return _with_header(files).selectExpr(*files.columns, "get(lines, 0) AS line")


def _with_header(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", f"{csv_text.split_lines('csv_text')} AS lines"
    ).selectExpr(
        "*", f"{evaluate_once(csv_text.split_fields('get(lines, 0)'))} AS header"
    )


def _explode_records(files: DataFrame, file_id: str, layout: str) -> DataFrame:
    """Split files into records; ``layout`` is worked out from the header once per file."""
    return (
        _with_header(files)
        .selectExpr(file_id, "lines", "size(header) AS width", layout)
        .selectExpr("* EXCEPT (lines)", f"posexplode({_RECORD_LINES}) AS (index, line)")
        .selectExpr(
            "*", "index + 1 AS record_no", f"{csv_text.split_fields('line')} AS fields"
        )
    )


def _place(name: str) -> str:
    """Where the header first has this name, from 0; -1 if it does not."""
    return f"int(array_position(header, {name})) - 1"


def _header_indices_expr(names: Iterable[str]) -> str:
    return f"transform(array({literals(names)}), name -> {_place('name')})"
