"""Helpers for running Arrow kernels on bounded-size chunks in Spark tasks."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import creditloom
from creditloom.errors import InputError
from creditloom.functions.sql import quote_identifier
from creditloom.llm.texts import Texts, iter_chunk_slices
from creditloom.sources import files
from creditloom.sources.scratch import scratch_folder

# Target chunk size, which a single longer text may exceed. A chunk holds at most 4,096 texts.
CHUNK_BYTES = 1 << 20
_TEXTS_PER_CHUNK = 4096

MAX_VOCABULARY_BYTES = 64 << 20

_PACKAGE_ARCHIVE_NAME = "creditloom-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def clean_text_column(name: str) -> Column:
    """Sanitise a text column for the kernels: null becomes empty and invalid UTF-8 U+FFFD."""
    return F.expr(f"make_valid_utf8(coalesce(string({quote_identifier(name)}), ''))")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a batch of texts into chunks, yielding each with its slice of the batch."""
    padded_sizes = pc.binary_length(texts).to_numpy() + chunk_bytes // _TEXTS_PER_CHUNK
    for chunk_slice in iter_chunk_slices(padded_sizes, chunk_bytes):
        yield chunk_slice, Texts.of(texts[chunk_slice])


def per_text(
    docs: DataFrame,
    text_column: str,
    kernel: Callable[[Texts], pa.Array],
    return_type: str,
) -> Column:
    """Build a column by applying the kernel to each document's full text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for _, chunk in iter_text_chunks(texts)])

    return make_arrow_udf(docs.sparkSession, apply_in_chunks, return_type)(
        clean_text_column(text_column)
    )


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF from a kernel that maps an Arrow array to one of the same length."""
    ship_package(spark)

    def apply(values: pa.Array) -> pa.Array:
        return kernel(values)

    return F.arrow_udf(apply, return_type)


def map_arrow_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply the kernel with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: kernel(batches), schema)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a tokenizer file's bytes, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder."
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if not file.is_file() or file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise InputError(f"The vocabulary {file} is missing, or too large to be one.")
    return spark.sparkContext.broadcast(file.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless Spark already ships it as an archive."""
    sc = spark.sparkContext
    package_dir = Path(creditloom.__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(_PACKAGE_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{scratch_folder(spark, 'code')}/{_PACKAGE_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
