"""Feature importance computed from the tree nodes of a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.store import get_history_prefix
from creditloom.operators.frames import create_local_df, aggregate_by
from creditloom.operators.ordering import top_n_per_key

# Source labels used in reports for application features and client history features.
MAIN_SOURCE = "Principal"
HISTORY_SOURCE = "Periférica"

# Application features whose names contain one of these belong to the financial family.
_FINANCIAL_KEYWORDS = ("amt_", "credit_", "annuity")

_IMPORTANCE_ORDER = "importance DESC, feature"


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved model as one row per node. Leaves have a null ``feature_index`` and no children.

    ``value`` is the tree's contribution to the margin if the node were a leaf. ``gain`` is the
    reduction in training loss from the node's split, summed over its rows.
    """
    nodes_df = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID AS tree", "nodeData.*"
    )
    trees_df = spark.read.parquet(f"{model_path}/treesMetadata").toDF(
        "tree", "settings", "weight"
    )
    return nodes_df.join(trees_df, "tree").selectExpr(
        "tree",
        "id AS node",
        "weight * prediction AS value",
        "IF(leftChild >= 0, split.featureIndex, NULL) AS feature_index",
        "IF(leftChild >= 0, array(leftChild, rightChild), array()) AS children",
        "greatest(gain, 0) * impurityStats[0] AS gain",
    )


def build_feature_catalog(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return ``feature_index``, ``feature``, ``source`` and ``family`` for each model feature."""
    rows = (
        (
            index,
            name,
            HISTORY_SOURCE if get_history_prefix(name) else MAIN_SOURCE,
            _get_feature_family(name),
        )
        for index, name in enumerate(features)
    )
    return create_local_df(
        spark, rows, "feature_index int, feature string, source string, family string"
    )


def _get_feature_family(feature: str) -> str:
    if get_history_prefix(feature):
        return "history"
    if "ext_source" in feature:
        return "external"
    return (
        "financial"
        if any(keyword in feature for keyword in _FINANCIAL_KEYWORDS)
        else "other"
    )


def rank_by_split_count(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank all features by the number of splits that use them."""
    return _rank_features(nodes_df, features, "count(*)")


def rank_by_gain(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank all features by total split gain, without normalisation."""
    return _rank_features(nodes_df, features, "sum(gain)")


def _rank_features(
    nodes_df: DataFrame, features: Sequence[str], importance_expr: str
) -> DataFrame:
    """Return the catalog with ``importance``, ``importance_rank`` and ``total``, highest first."""
    importances_df = aggregate_by(
        nodes_df, ["feature_index"], {"used": importance_expr}
    )
    # There is one row per feature, so the whole ranking fits in one sorted array.
    entry_expr = "struct(-importance AS sort_key, feature, importance, source, family)"
    return (
        build_feature_catalog(nodes_df.sparkSession, features)
        .join(importances_df, "feature_index", "left")
        .selectExpr("*", "coalesce(used, 0) AS importance")
        .selectExpr(
            f"sort_array(collect_list({entry_expr})) AS entries",
            "sum(importance) AS total",
        )
        .selectExpr("posexplode(entries) AS (index, entry)", "total")
        .selectExpr(
            "entry.* EXCEPT (sort_key)", "index + 1 AS importance_rank", "total"
        )
    )


def select_top_by_source(importances_df: DataFrame, n: int = 25) -> DataFrame:
    """Return the ``n`` most important features overall and per source, labelled by ``scope``."""
    scoped_df = importances_df.selectExpr("explode(array('all', source)) AS scope", "*")
    return top_n_per_key(
        scoped_df, ["scope"], _IMPORTANCE_ORDER, n, "scope_rank"
    ).select("scope", "scope_rank", "feature", "importance", "source", "family")
