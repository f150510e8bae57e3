"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents are fingerprinted in one pass, and fingerprints are deduplicated before the similarity
search, so a text with millions of copies is searched for only once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.components import find_component_roots
from creditloom.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from creditloom.llm.rows import (
    column,
    with_unique_row_id,
    salted_left_join,
    materialise_to_parquet,
)
from creditloom.llm.tasks import per_text
from creditloom.llm.texts import (
    Texts,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    xxh64,
)
from creditloom.operators.frames import aggregate_by

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_ASCII_LOWER = bytes(range(256)).lower()
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in the XXH64 of over half of the ASCII-lowercased text's
    shingles; a text shorter than ``shingle_words`` is one shingle. Fingerprints within Hamming
    distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the connected
    component.

    Null or blank text has fingerprint 0, which is clustered like any other. Rows with null ids are
    clustered too, and ``component_id`` is null only if every id in the cluster is null. Duplicate
    rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63."
        )
    fingerprint = per_text(
        docs, text_column, partial(fingerprints, shingle_words), "bigint"
    )
    fingerprints_df = docs.select(
        column(id_column).alias("doc_id"), fingerprint.alias("fingerprint")
    )
    fingerprints_df = materialise_to_parquet(fingerprints_df, "fingerprints")
    distinct_df = materialise_to_parquet(
        aggregate_by(fingerprints_df, ["fingerprint"], {"first": "min(doc_id)"}),
        "distinct",
    )

    roots = find_component_roots(find_hamming_edges(distinct_df, max_distance))
    members = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialise_to_parquet(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    component_ids = aggregate_by(members, ["root"], {"component_id": "min(first)"})
    clusters = salted_left_join(members, component_ids, "root", "fingerprint").drop(
        "root", "first"
    )
    # Salt by row index, which is unique within a file, because duplicates may also share an id.
    indexed_df = fingerprints_df.selectExpr("*", "_metadata.row_index AS place")
    clustered_df = salted_left_join(indexed_df, clusters, "fingerprint", "place")
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``cluster_near_duplicates``.

    The row with the smallest id is kept, with nulls sorted last. Of duplicate rows, one is kept.
    """
    docs, row_id_col = with_unique_row_id(docs, id_column)
    doc_id = column(id_column)
    sort_key = F.struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        F.col(row_id_col).alias("row"),
    )
    keyed_df = docs.select(sort_key.alias("doc_id"), column(text_column).alias("text"))
    clusters = cluster_near_duplicates(keyed_df, shingle_words, max_distance)
    canonical_ids = clusters.filter("doc_id.row = component_id.row").selectExpr(
        f"doc_id.row AS {row_id_col}"
    )
    return docs.join(
        materialise_to_parquet(canonical_ids, "kept-rows"), row_id_col, "left_semi"
    ).drop(row_id_col)


def fingerprints(shingle_words: int, texts: Texts) -> pa.Array:
    """Compute each text's SimHash fingerprint as a signed 64-bit integer."""
    words = texts.translated(_ASCII_LOWER).words
    n_shingles = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    text_ids = counts_to_group_ids(n_shingles)
    shingle_lengths = np.minimum(words.per_text, shingle_words)[text_ids]
    flat_words = words.binaries().take(
        concat_ranges(concat_ranges(words.bounds[:-1], n_shingles), shingle_lengths)
    )
    shingles = pa.LargeListArray.from_arrays(
        counts_to_offsets(shingle_lengths), flat_words
    )
    hashes = xxh64(
        pc.binary_join(shingles, pa.scalar(b" ", pa.large_binary())), HASH_SEED
    )

    bit_counts = [
        np.bincount(256 * text_ids + octet, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for octet in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
