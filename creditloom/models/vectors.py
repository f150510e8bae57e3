"""Feature vector assembly for MLlib tree models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import as_double, literal
from creditloom.sources.schemas import CLIENT_KEY

VECTOR_COL = "feature_vector"

# MLlib does not support missing values. This sentinel is below any real value, so trees can split
# on missingness and no imputation statistics need to be stored for scoring.
MISSING_SENTINEL = -1e30

# About 100 MB of vectors. Small datasets still get a few partitions at a tenth of this size.
ROWS_PER_PARTITION = 50_000
_BASE_PARTITIONS = 8


def vectorise(
    df: DataFrame,
    features: Sequence[str],
    passthrough_cols: Sequence[str],
    unordered: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return ``passthrough_cols`` and a vector assembled from ``features`` in the given order.

    Other columns are dropped, and features absent from ``df`` are treated as missing.
    ``unordered`` maps nominal features, which trees split by category subset, to their
    cardinality. Their missing values are encoded as one extra category.
    """
    input_cols = set(df.columns)
    unordered = unordered or {}
    feature_exprs = []
    attributes = {"numeric": [], "nominal": []}
    for index, name in enumerate(features):
        value_expr = as_double(name) if name in input_cols else "double(NULL)"
        if cardinality := unordered.get(name):
            feature_exprs.append(f"coalesce({value_expr}, {cardinality}D)")
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": cardinality + 1}
            )
        else:
            feature_exprs.append(
                f"coalesce(nanvl({value_expr}, NULL), {literal(MISSING_SENTINEL)})"
            )
            attributes["numeric"].append({"idx": index, "name": name})
    non_empty_attrs = {
        attr_type: attrs for attr_type, attrs in attributes.items() if attrs
    }
    metadata = {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(features)}}
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return df.select(*passthrough_cols, vector.alias(VECTOR_COL, metadata=metadata))


def get_training_partition_count(n_rows: int) -> int:
    """Return the partition count for a training set of ``n_rows`` rows."""
    full_partitions = n_rows / ROWS_PER_PARTITION
    return math.ceil(
        max(full_partitions, min(10 * full_partitions, _BASE_PARTITIONS), 1)
    )


def repartition_deterministically(examples_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort the examples by client key for reproducible training.

    MLlib samples rows by position for binning and subsampling. Without this, the same tables and
    seed would produce a different model whenever the files, cluster or join strategy changed.
    Examples already joined in ``get_training_partition_count`` partitions are not reshuffled.
    """
    return examples_df.repartition(
        get_training_partition_count(n_rows), CLIENT_KEY
    ).sortWithinPartitions(CLIENT_KEY)


def vector_features(df: DataFrame) -> list[str]:
    """Return the feature names in vector order."""
    return [attr["name"] for attr in _get_vector_attributes(df)]


def get_categorical_cardinalities(df: DataFrame) -> dict[str, int]:
    """Return the cardinality of each nominal feature, including the missing-value category."""
    return {
        attr["name"]: attr["num_vals"]
        for attr in _get_vector_attributes(df)
        if "num_vals" in attr
    }


def _get_vector_attributes(df: DataFrame) -> list[dict]:
    attrs_by_type = df.schema[VECTOR_COL].metadata["ml_attr"]["attrs"]
    return sorted(
        (attr for attrs in attrs_by_type.values() for attr in attrs),
        key=lambda attr: attr["idx"],
    )
