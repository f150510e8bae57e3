"""Discover and load the source tables in an input directory."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import InputError
from creditloom.functions.sql import alias_expressions, quote_identifier
from creditloom.parallel import map_concurrently
from creditloom.sources import csv, files
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.scratch import cut_lineage, scratch_folder
from creditloom.sources.tables import Table

_CSV_SUFFIXES = (".csv", ".csv.gz")
_SUFFIXES = (".parquet", "", *_CSV_SUFFIXES)

RECORD, AS_SENT = "_record", "_as_sent"


@dataclass(frozen=True)
class ApplicantBatch:
    """Typed applicant rows, with the input position in ``RECORD`` and the raw row in ``AS_SENT``.

    The position is unique and sorts in input order. For a CSV batch, the raw row holds the fields
    as strings, with the header's original column names and order.
    """

    rows: DataFrame
    is_csv: bool


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` listing all missing required columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{source_name} lacks required columns: {', '.join(missing)}.")
    return df


def read_source(
    spark: SparkSession, path: str, name: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read the source table ``name`` from a path, and check that it has the required columns."""
    schema = SCHEMAS[name]
    if path.lower().endswith(".parquet"):
        df = spark.read.parquet(path)
    elif _is_csv(path):
        df = csv.read_csv_export(spark, path, schema, line_breaks)
        if name in ("application_train", "application_test"):
            # Undeclared application columns become features, so their types must be inferred.
            df = csv.infer_numeric_columns(
                df, [c for c in df.columns if c not in schema.types]
            )
    else:
        df = Table(spark, path).read()
    return require_columns(df, schema.required, f"Table {name} at {path}")


def open_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a source for reuse, staging CSV as Parquet in the shared directory to parse it once."""
    df = read_source(spark, path, name)
    return (
        Table(spark, scratch_folder(spark, name)).replace(df) if _is_csv(path) else df
    )


def open_batch(spark: SparkSession, location: str) -> ApplicantBatch:
    """Load new applicants from a CSV or Parquet path, or a directory's ``application_test``."""
    name = "application_test"
    schema = SCHEMAS["application_test"]
    if not location.lower().endswith((".parquet", *_CSV_SUFFIXES)):
        location = SourceCatalog(spark, location).path(name)
    if not files.exists(spark, location):
        raise InputError(f"The batch {location} is missing.")
    position_expr = f"{csv.FILE_ORDER} AS {RECORD}"
    if not _is_csv(location):
        df = cut_lineage(
            read_source(spark, location, name).selectExpr("*", position_expr)
        )
        return ApplicantBatch(
            df.selectExpr("*", f"struct(* EXCEPT ({RECORD})) AS {AS_SENT}"), False
        )
    export = csv.CsvExport(spark, location)
    raw_fields = ", ".join(
        alias_expressions(
            {raw_name: quote_identifier(raw_name.lower()) for raw_name in export.header}
        )
    )
    select_exprs = [
        *export.typed_columns(schema),
        position_expr,
        f"struct({raw_fields}) AS {AS_SENT}",
    ]
    df = require_columns(
        export.texts().selectExpr(*select_exprs), schema.required, location
    )
    extra_columns = [
        column for column in map(str.lower, export.header) if column not in schema.types
    ]
    return ApplicantBatch(
        csv.infer_numeric_columns(cut_lineage(df), extra_columns), True
    )


def _is_csv(path: str) -> bool:
    return path.lower().endswith(_CSV_SUFFIXES)


class SourceCatalog(Mapping[str, DataFrame]):
    """Mapping of a directory's source tables by name, loaded and validated on first access.

    Paths are resolved in this order: ``<name>.parquet``, a ``<name>`` directory written by one of
    the jobs, ``<name>.csv``, ``<name>.csv.gz``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = open_table(self.spark, self.path(name), name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and self._find(name) is not None

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def require(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load and validate the tables up front so that a job fails fast on invalid input."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def path(self, name: str) -> str:
        """Return the table's path, or raise ``InputError`` if it is missing."""
        path = self._find(name)
        if path is None:
            raise InputError(f"Table {name} is missing from {self.folder}.")
        return path

    def signatures(self, names: Iterable[str]) -> dict[str, str]:
        """Return a fingerprint per table, used to check whether saved results are stale."""
        return {
            name: files.get_path_fingerprint(self.spark, self.path(name))
            for name in names
        }

    def _find(self, name: str) -> str | None:
        candidates = [f"{name}{suffix}" for suffix in _SUFFIXES]
        for candidate in candidates:
            if files.exists(self.spark, f"{self.folder}/{candidate}"):
                return f"{self.folder}/{candidate}"
        for entry in files.list_names(self.spark, self.folder):
            if entry.lower() in candidates:
                return f"{self.folder}/{entry}"
        return None
