"""Job output tables, stored as plain Parquet or CSV files in a versioned directory.

Each version's commit marker lists the subdirectories (parts) that make up that snapshot. Every
overwrite, append and upsert writes a new part and commits an updated list.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.errors import ArtifactNotFoundError
from creditloom.functions.sql import literal, literals
from creditloom.operators.ordering import first_row_per_key
from creditloom.sources import csv, files
from creditloom.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Above this many parts, the newest and smallest ones are compacted to keep reads cheap.
MAX_PARTS = 16

# Approximate maximum bucket size within each part of a bucketed table.
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16

_BUCKET = "_bucket"
_PART_IN_PATH = literal(rf"/(\d+)/({_BUCKET}=\d+/)?[^/]+$")

_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": csv.write_csv,
    "csv.gz": lambda df, path: csv.write_csv(df, path, compression="gzip"),
}
FORMATS = tuple(_WRITERS)


class Table:
    """A versioned table that supports overwrite and append.

    ``file_format`` is ``parquet``, ``csv`` or ``csv.gz``. It only applies to writes: reads use the
    format and schema saved with the data.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self._file_format = file_format
        self._versions = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.current() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        metadata = self._details()
        return self._combine(metadata, metadata["parts"])

    def last_batch_id(self) -> int | None:
        """Return the batch ID of the latest write, if it had one."""
        return self._details()["batch_id"]

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the written files."""
        metadata = self._write(df, after=[])
        return self._scan(metadata, metadata["parts"])

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Idempotent when given a ``batch_id``: replayed micro-batches are skipped."""
        current = self._versions.current()
        previous_metadata = (
            current.details if current else {"parts": [], "batch_id": None}
        )
        if (
            None not in (batch_id, previous_metadata["batch_id"])
            and batch_id <= previous_metadata["batch_id"]
        ):
            return
        metadata = self._write(df, previous_metadata["parts"], batch_id)
        if len(metadata["parts"]) > MAX_PARTS:
            self._merge_newest(metadata)

    def _details(self) -> dict:
        current = self._versions.current()
        if current is None:
            raise ArtifactNotFoundError(f"There is no finished table in {self.folder}.")
        return current.details

    def _merge_newest(self, metadata: dict) -> None:
        """Compact from the oldest part that is smaller than all later parts combined.

        Falls back to the last two parts. Large parts are therefore rarely rewritten.
        """
        parts = metadata["parts"]
        sizes = [files.size(self.spark, f"{self.folder}/{part}") for part in parts]
        candidates = (
            index for index, size in enumerate(sizes) if size < sum(sizes[index + 1 :])
        )
        start = next(candidates, len(parts) - 2)
        self._write(
            self._combine(metadata, parts[start:]), parts[:start], metadata["batch_id"]
        )

    def _write(
        self, df: DataFrame, after: Sequence[str], batch_id: int | None = None
    ) -> dict:
        path = self._versions.next_path()
        _WRITERS[self._file_format](df, path)
        metadata = {
            "parts": [*after, path.rpartition("/")[2]],
            "batch_id": batch_id,
            "format": self._file_format,
            "schema": df.schema.jsonValue(),
        }
        self._versions.finish(path, metadata)
        log.info("Wrote %s", path)
        return metadata

    def _combine(self, metadata: dict, parts: Sequence[str]) -> DataFrame:
        """Merge consecutive parts into a single DataFrame."""
        return self._scan(metadata, parts)

    def _scan(self, metadata: dict, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        paths = [f"{self.folder}/{part}" for part in parts]
        if metadata["format"] == "parquet":
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return csv.read_written_csv(self.spark, paths, schema)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        file_format: str = "parquet",
    ):
        super().__init__(spark, folder, file_format)
        self.key = list(key)

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Atomically insert or replace rows. Keys must be unique and non-null."""
        self.append(changes, batch_id)

    def _combine(self, metadata: dict, parts: Sequence[str]) -> DataFrame:
        return self._newest_rows(parts, partial(self._scan, metadata))

    def _newest_rows(
        self,
        parts: Sequence[str],
        scan: Callable[[Sequence[str]], DataFrame],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key that passes ``filter_fn``.

        Avoids sorting the oldest part, which is usually the largest.
        """
        base_df = filter_fn(scan(parts[:1]))
        if len(parts) == 1:
            return base_df
        part_expr = (
            f"int(regexp_extract(_metadata.file_path, {_PART_IN_PATH})) AS _part"
        )
        changes_df = filter_fn(scan(parts[1:]).selectExpr("*", part_expr))
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        if len(parts) > 2:
            changes_df = first_row_per_key(changes_df, self.key, "_part DESC")
        return changes_df.drop("_part").unionByName(unchanged_df)


class BucketedTable(KeyedTable):
    """A keyed Parquet table that uses bucket pruning so that point lookups read only a few files.

    Large parts are rewritten into buckets by the hash of the first key column. The bucket count
    is a power of two that scales with the part's size.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        super().__init__(spark, folder, key)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the first key column."""
        distinct_keys_df = keys_df.select(self.key[0]).distinct()
        return self._read_buckets(
            distinct_keys_df,
            lambda df: df.join(distinct_keys_df, self.key[0], "left_semi"),
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return a bucket-pruned superset of ``look_up``, for callers that do their own join."""
        return self._read_buckets(keys_df, lambda df: df)

    def _read_buckets(
        self, keys_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        metadata = self._details()
        bucket_counts = {part: self._n_buckets(part) for part in metadata["parts"]}
        bucket_expr, bucket_ids = self._bucket(max(bucket_counts.values())), [0]
        if max(bucket_counts.values()) > 1:
            bucket_ids = [
                row[0] for row in keys_df.selectExpr(bucket_expr).distinct().collect()
            ] or bucket_ids
        folders = {
            part: self._folders(part, n_buckets, bucket_ids)
            for part, n_buckets in bucket_counts.items()
        }
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))

        def scan(parts: Sequence[str]) -> DataFrame:
            df = reader.parquet(*(folder for part in parts for folder in folders[part]))
            return df.filter(f"{bucket_expr} IN ({literals(bucket_ids)})")

        parts = [part for part in metadata["parts"] if folders[part]]
        return (
            self._newest_rows(parts, scan, filter_fn) if parts else self.read().limit(0)
        )

    def _folders(
        self, part: str, n_buckets: int, bucket_ids: Sequence[int]
    ) -> list[str]:
        path = f"{self.folder}/{part}"
        if n_buckets == 1:
            return [path]
        names = {f"{_BUCKET}={bucket_id % n_buckets}" for bucket_id in bucket_ids}
        return [
            f"{path}/{name}"
            for name in files.list_names(self.spark, path)
            if name in names
        ]

    def _n_buckets(self, part: str) -> int:
        return self._versions.details(part).get("n_buckets", 1)

    def _bucket(self, n_buckets: int) -> str:
        return f"pmod(xxhash64(string({self.key[0]})), {n_buckets})"

    def _write(
        self, df: DataFrame, after: Sequence[str], batch_id: int | None = None
    ) -> dict:
        metadata = super()._write(df, after, batch_id)
        unbucketed_part = metadata["parts"][-1]
        size = files.size(self.spark, f"{self.folder}/{unbucketed_part}")
        if size <= BUCKET_BYTES:
            return metadata
        n_buckets = min(2 ** math.ceil(math.log2(size / BUCKET_BYTES)), MAX_BUCKETS)
        bucket_expr = f"{self._bucket(n_buckets)} AS {_BUCKET}"
        path = self._versions.next_path()
        bucketed_df = (
            self._scan(metadata, [unbucketed_part])
            .selectExpr("*", bucket_expr)
            .hint("rebalance", _BUCKET)
        )
        bucketed_df.write.partitionBy(_BUCKET).parquet(path)
        metadata = {
            **metadata,
            "parts": [*after, path.rpartition("/")[2]],
            "n_buckets": n_buckets,
        }
        self._versions.finish(path, metadata)
        return metadata


def write_report(report_df: DataFrame, folder: str) -> DataFrame:
    """Write a report as a single CSV file and return it. Its size must not grow with the data."""
    return Table(report_df.sparkSession, folder, "csv").replace(report_df.coalesce(1))
