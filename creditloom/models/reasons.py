"""Per-feature contributions that explain the ensemble's predicted probabilities.

Along an applicant's decision path, the change in prediction from parent to child is attributed to
the split feature. These contributions are identical for all rows that reach the same leaf, so
they are computed once per leaf and joined to the applicants.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.models.boosting import predict_leaf_indices
from creditloom.models.bundle import ModelBundle
from creditloom.operators.frames import aggregate_by, union_with_label
from creditloom.operators.joins import SALT, salt_expr
from creditloom.sources.scratch import cut_lineage

# About 200 MB. Five models of 2,000 trees with 64 leaves have at most 4.5 million path steps.
MAX_BROADCAST_STEPS = 5_000_000


def compute_feature_contributions(
    bundle: ModelBundle, nodes: DataFrame, vectors_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return the probability ``contribution`` of each ``feature_index`` on a row's decision paths.

    ``nodes`` holds the ``tree_nodes`` of all models with a 1-based ``fold``, and ``id_cols`` must
    uniquely identify a row. A row's contributions sum to its probability minus
    ``base_probability``, the ensemble's prediction before any split.
    """
    leaves_by_fold = {
        fold: predict_leaf_indices(model, vectors_df, id_cols)
        for fold, model in enumerate(bundle.models, 1)
    }
    row_leaves_df = union_with_label(leaves_by_fold, "fold").selectExpr(
        *id_cols, "fold", "posexplode_outer(leaves) AS (tree, leaf)"
    )
    row_paths_df = _join_leaf_paths(
        row_leaves_df, cut_lineage(_build_leaf_paths(nodes)), id_cols
    )
    margin_deltas_df = aggregate_by(
        row_paths_df.selectExpr(*id_cols, "fold", "inline(path)"),
        [*id_cols, "fold", "feature_index"],
        {"move": "sum(move)"},
    )

    # Convert each model's margin deltas to probabilities using the sigmoid's secant slope.
    fold_window = f"OVER (PARTITION BY {', '.join(id_cols)}, fold)"
    margins_df = margin_deltas_df.repartition(*id_cols).selectExpr(
        "*",
        f"sum(IF(feature_index IS NULL, move, 0)) {fold_window} AS base",
        f"sum(move) {fold_window} AS margin",
    )
    base_expr = _probability("base")
    secant_expr = f"try_divide({_probability('margin')} - {base_expr}, margin - base)"
    slope_expr = f"coalesce({secant_expr}, 2 * {base_expr} * (1 - {base_expr}))"
    contributions_df = aggregate_by(
        margins_df,
        [*id_cols, "feature_index"],
        {
            "contribution": f"sum(move * {slope_expr}) / {len(bundle.models)}",
            "base": f"avg({base_expr})",
        },
    )
    ensemble_base_expr = f"max(IF(feature_index IS NULL, base, NULL)) OVER (PARTITION BY {', '.join(id_cols)})"
    return contributions_df.selectExpr(
        "* EXCEPT (base)", f"{ensemble_base_expr} AS base_probability"
    ).filter("feature_index IS NOT NULL")


def _join_leaf_paths(
    row_leaves_df: DataFrame, paths_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Join leaf paths to rows, broadcasting if small so per-feature sums precede any shuffle."""
    join_keys = ["fold", "tree", "leaf"]
    if paths_df.selectExpr("sum(size(path))").first()[0] <= MAX_BROADCAST_STEPS:
        return row_leaves_df.join(F.broadcast(paths_df), join_keys)
    # Common leaves are hot keys, so salt the join and look up each path once per salt. Spark
    # underestimates the size of exploded rows; the hints stop it from broadcasting them.
    salted_df = row_leaves_df.selectExpr("*", salt_expr(id_cols))
    salted_paths_df = (
        salted_df.select(*join_keys, SALT)
        .distinct()
        .join(paths_df.hint("shuffle_hash"), join_keys)
    )
    return salted_df.join(salted_paths_df.hint("merge"), [*join_keys, SALT])


def _probability(margin_expr: str) -> str:
    return f"(1 / (1 + exp(-2 * {margin_expr})))"


def _build_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Build each leaf's path of (feature_index, move) steps. The root step has a null feature.

    Nodes are numbered depth first, so a single pass over a tree's nodes visits each parent before
    its children and can extend the parent's path.
    """
    trees_df = aggregate_by(
        nodes,
        ["fold", "tree"],
        {
            "nodes": "sort_array(collect_list(struct(node, value, feature_index, children)))"
        },
    )
    paths_expr = """
        aggregate(
          nodes,
          map(0, array(struct(int(NULL) AS feature_index, nodes[0].value AS move))),
          (known, parent) -> map_concat(known, map_from_arrays(
            parent.children,
            transform(parent.children, child -> array_append(
              known[parent.node],
              struct(parent.feature_index AS feature_index,
                     nodes[child].value - parent.value AS move))))))"""
    return trees_df.selectExpr(
        "fold",
        "tree",
        f"{paths_expr} AS paths",
        "filter(nodes, node -> node.feature_index IS NULL) AS leaves",
    ).selectExpr(
        "fold",
        "tree",
        "posexplode(transform(leaves, leaf -> paths[leaf.node])) AS (leaf, path)",
    )
