"""Lossless reading and writing of CSV files with a header row."""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from creditloom.errors import InputError
from creditloom.functions import csv_text
from creditloom.functions.sql import (
    alias_expressions,
    literal,
    literals,
    quote_identifier,
)
from creditloom.sources.schemas import TableSchema

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Sort key for a row's input position, with files in name order. Also valid across file splits.
FILE_ORDER = (
    "struct(_metadata.file_path AS file, _metadata.file_block_start AS split,"
    " monotonically_increasing_id() AS line)"
)

# Fallbacks for the two ingestion metadata columns when an export omits them. The IDs increase
# with a row's position in its file.
_INGEST_METADATA_EXPRS = {
    "row_seq": "monotonically_increasing_id()",
    "loaded_at": "_metadata.file_modification_time",
}


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV files to a new directory. Nulls become empty fields, and empty strings ``""``."""
    rows.write.options(
        **_CSV_OPTIONS,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read back exactly what ``write_csv`` wrote."""
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    # Empty fields are null regardless of nullValue; its default would also turn "" into null.
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            mode="FAILFAST",
            multiLine=has_strings,
            lineSep="\n",
            nullValue="\0null",
        )
        .csv(list(paths))
    )


class CsvExport:
    """A CSV file, or a directory of CSV files with the same header.

    Spark cannot split files with multiline values. A quick parallel scan finds the files with an
    unclosed quote at the end of a line, and only those are read in multiline mode, one task per
    file. Pass ``line_breaks`` to skip the scan if you know whether such values are present.
    """

    def __init__(self, spark: SparkSession, path: str, line_breaks: bool | None = None):
        self._spark = spark
        self._path = path
        self._line_breaks = line_breaks
        self.header, self._line_end = _read_header(spark, path)
        self._names = [name.lower() for name in self.header]

    def texts(self) -> DataFrame:
        """Read all columns as raw strings with lowercase names, plus Spark's ``_metadata``."""
        if self._line_breaks is not None:
            return self._parse(self._line_breaks)
        lines_df = self._spark.read.text(self._path, lineSep=self._line_end)
        multiline_files_df = lines_df.filter(
            csv_text.has_unclosed_quote("value")
        ).select("_metadata.file_path")
        multiline_paths = [
            row.file_path for row in multiline_files_df.distinct().collect()
        ]
        if not multiline_paths:
            return self._parse(False)
        # Spark pushes file path filters down to the file listing.
        is_multiline = f"_metadata.file_path IN ({literals(multiline_paths)})"
        return (
            self._parse(False)
            .filter(f"NOT {is_multiline}")
            .union(self._parse(True).filter(is_multiline))
        )

    def typed_columns(self, schema: TableSchema) -> list[str]:
        """Build the expressions that convert ``texts`` to the columns of ``read_csv_export``."""
        exprs = {}
        for name, sql_type in {
            **schema.types,
            **_undeclared_column_types(self._names, schema.types),
        }.items():
            if name in self._names:
                exprs[name] = _cast_expr(name, sql_type, self._path)
            elif name in _INGEST_METADATA_EXPRS:
                exprs[name] = _INGEST_METADATA_EXPRS[name]
        return alias_expressions(exprs)

    def _parse(self, line_breaks: bool) -> DataFrame:
        string_schema = StructType(
            [StructField(name, StringType()) for name in self._names]
        )
        return (
            self._spark.read.schema(string_schema)
            .options(
                **_CSV_OPTIONS,
                mode="FAILFAST",
                enforceSchema=False,
                lineSep=self._line_end,
            )
            .csv(self._path, multiLine=line_breaks)
            .select("*", "_metadata")
        )


def read_csv_export(
    spark: SparkSession, path: str, schema: TableSchema, line_breaks: bool | None = None
) -> DataFrame:
    """Read a ``CsvExport`` and cast its columns to the declared types.

    Columns are matched by header name, ignoring order and case. Common missing-value markers
    become null, and a malformed value fails the job with an error showing the column and value.
    Undeclared columns pass through as strings.
    """
    export = CsvExport(spark, path, line_breaks)
    return export.texts().selectExpr(*export.typed_columns(schema))


def infer_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to double if it contains only numeric values."""
    if not columns:
        return rows
    count_exprs = [
        f"count_if(NOT {csv_text.is_decimal(quote_identifier(name))})"
        for name in columns
    ]
    non_numeric_counts = dict(zip(columns, rows.selectExpr(*count_exprs).first()))
    return rows.withColumns(
        {
            name: rows[quote_identifier(name)].cast("double")
            for name in columns
            if not non_numeric_counts[name]
        }
    )


def _read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the export's original column names and its line separator."""
    header_row = spark.read.text(path, lineSep="\n").first()
    if header_row is None:
        raise InputError(f"{path} has no header.")
    names = next(csv.reader([header_row.value]))
    if len({name.lower() for name in names}) < len(names):
        raise InputError(f"The header of {path} names a column twice.")
    return names, "\r\n" if header_row.value.endswith("\r") else "\n"


def _undeclared_column_types(
    header: Sequence[str], declared: Mapping[str, str]
) -> dict[str, str]:
    return {name: "string" for name in header if name not in declared}


def _cast_expr(name: str, sql_type: str, path: str) -> str:
    column = quote_identifier(name)
    if sql_type == "string":
        return csv_text.value_or_null(column)
    cast_exprs = [f"try_cast({column} AS {sql_type})"]
    if sql_type == "double":
        cast_exprs = [f"IF({csv_text.is_decimal(column)}, {cast_exprs[0]}, NULL)"]
    elif sql_type in ("int", "bigint"):
        # Tools without nullable integers write 3 as 3.0.
        cast_exprs.append(
            f"try_cast(regexp_replace({column}, '[.]0*$', '') AS {sql_type})"
        )
    error_prefix = literal(f"Column {name} of {path} holds an unreadable {sql_type}: ")
    # The lambda stops Spark codegen from fusing all column casts into one method, which at twenty
    # columns is too large to JIT-compile. It is never evaluated for valid values.
    cast_exprs.append(
        f"transform(array({column}), text -> raise_error(concat({error_prefix}, text)))[0]"
    )
    return f"IF({csv_text.is_present(column)}, coalesce({', '.join(cast_exprs)}), NULL)"
