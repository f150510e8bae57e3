"""Gradient-boosted trees with early stopping on holdout AUC."""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from creditloom.errors import InputError
from creditloom.functions.sql import literal, evaluate_once
from creditloom.models.vectors import VECTOR_COL, get_categorical_cardinalities
from creditloom.operators import sampling
from creditloom.operators.metrics import roc_auc
from creditloom.sources.schemas import LABEL
from creditloom.sources.scratch import shared_folder

# Rounds are evaluated in blocks of ``patience``, but a block below this size is not worth a job.
MIN_BLOCK_ROUNDS = 16

# Margins are half log-odds within a few units of zero, so this width gives a few thousand buckets.
MARGIN_BAND = 2.0**-11

# Each concurrent fit caches its own binned copy of the data. This many rows take about 200 MB.
BINNED_ROWS_PER_CORE = 200_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for one model, defaulting to those of the risk model.

    Trees grow level-wise to the depth needed for ``n_leaves``. ``default_weight`` is the class
    weight of a defaulted loan relative to a repaid one; None balances the two classes.
    """

    max_rounds: int = 2000
    patience: int = 100
    learning_rate: float = 0.03
    n_leaves: int = 63
    min_leaf_rows: int = 50
    row_sample: float = 1.0
    column_sample: float = 0.8
    n_bins: int = 128
    default_weight: float | None = None
    seed: int = sampling.SEED

    def shortened(self) -> "BoostingSettings":
        """Return a copy with fewer and smaller trees, for a run that takes seconds."""
        return replace(self, max_rounds=10, patience=5, n_leaves=8)

    def first_budget(self, expected_rounds: int | None = None) -> int:
        """Return the initial round budget, with headroom over ``expected_rounds`` if given."""
        n_rounds = (
            math.ceil(1.25 * expected_rounds) if expected_rounds else 4 * self.patience
        )
        return min(n_rounds, self.max_rounds)

    def next_budget(self, aucs: Sequence[float | None]) -> int:
        """Return the next round budget when ``aucs`` has not triggered early stopping.

        If the AUC recently stalled for a third of the patience, it is plateauing and the budget
        grows 1.5x. If it is still improving steadily, the budget grows 3x.
        """
        longest_plateau = max(_rounds_since_best(aucs)[len(aucs) // 2 :])
        growth_factor = 1.5 if 3 * longest_plateau >= self.patience else 3
        return min(math.ceil(growth_factor * len(aucs)), self.max_rounds)

    def blocks(self, rounds: range) -> list[range]:
        """Split zero-based rounds into evaluation blocks."""
        size = max(self.patience, MIN_BLOCK_ROUNDS)
        return [rounds[start : start + size] for start in range(0, len(rounds), size)]


RISK_MODEL = BoostingSettings()
# The baseline is smaller and faster, and weights defaults 11:1 against repaid loans.
BASELINE_MODEL = BoostingSettings(
    max_rounds=1000,
    patience=50,
    learning_rate=0.05,
    n_leaves=31,
    min_leaf_rows=30,
    row_sample=0.8,
    default_weight=11.0,
)


@dataclass(frozen=True)
class FitResult:
    """A ``model`` truncated at its best round, with its training history.

    ``holdout_aucs`` has one value per round up to the stopping round. ``grown`` is the untruncated
    ensemble, which has at least that many rounds.
    """

    model: GBTClassificationModel
    grown: GBTClassificationModel
    best_round: int
    holdout_aucs: list[float | None]

    @property
    def holdout_auc(self) -> float | None:
        return self.holdout_aucs[self.best_round - 1]


def fit_boosted_trees(
    train_df: DataFrame,
    holdout_df: DataFrame,
    settings: BoostingSettings,
    expected_rounds: int | None = None,
) -> FitResult:
    """Fit on ``train_df`` with early stopping on ``holdout_df`` AUC, keeping the best round.

    Both DataFrames contain the label and the feature vector. MLlib supports neither early stopping
    on AUC nor warm starts, so a budget of rounds is trained and evaluated block by block, and is
    increased only if the AUC was still improving at the end. Refitting with a larger budget
    reproduces the earlier trees, which are not re-evaluated. ``expected_rounds`` sizes the initial
    budget and does not affect the result.
    """
    spark = train_df.sparkSession
    n_repaid, n_defaults = sampling.class_sizes(train_df)
    if n_repaid + n_defaults == 0:
        raise InputError("There are no applications to train on.")
    if settings.default_weight is None:
        weight_expr = sampling.balanced_weight_expr(n_repaid, n_defaults)
    else:
        weight_expr = sampling.fixed_weight_expr(settings.default_weight)
    weighted_df = train_df.selectExpr(LABEL, VECTOR_COL, f"{weight_expr} AS weight")

    # MLlib checkpoints its running predictions every few rounds, if a checkpoint directory is set.
    shared_folder(spark)
    classifier = _build_classifier(
        settings, _max_cardinality(train_df, n_repaid + n_defaults)
    )
    budget = settings.first_budget(expected_rounds)
    aucs = []
    while True:
        ensemble = classifier.setMaxIter(budget).fit(weighted_df)
        for block in settings.blocks(range(len(aucs), budget)):
            aucs += auc_by_round(ensemble, holdout_df, block)
            best, last = find_early_stopping_rounds(aucs, settings.patience)
            if last - best == settings.patience or last == settings.max_rounds:
                return FitResult(
                    _slice_ensemble(ensemble, range(best)), ensemble, best, aucs[:last]
                )
        budget = settings.next_budget(aucs)


def get_fit_parallelism(df: DataFrame) -> int:
    """Return the number of models to fit concurrently on ``df``.

    Small fits run in parallel to keep the cores busy. Large fits run sequentially, since one
    saturates the cores, and several would evict each other's binned rows at every tree level.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(BINNED_ROWS_PER_CORE * n_cores / max(df.count(), 1))


def find_early_stopping_rounds(
    aucs: Sequence[float | None], patience: int
) -> tuple[int, int]:
    """Return the one-based best and last rounds. Only a strictly higher AUC is an improvement."""
    best_round = 1
    for round_no, stall_count in enumerate(_rounds_since_best(aucs), 1):
        best_round = round_no - stall_count
        if stall_count == patience:
            return best_round, round_no
    return best_round, len(aucs)


def _rounds_since_best(aucs: Sequence[float | None]) -> list[int]:
    best_index, stall_counts = 0, []
    for index, auc in enumerate(aucs):
        if auc is not None and auc > aucs[best_index]:
            best_index = index
        stall_counts.append(index - best_index)
    return stall_counts


def auc_by_round(
    model: GBTClassificationModel, df: DataFrame, rounds: range | None = None
) -> list[float | None]:
    """Return the exact AUC after each of the consecutive, zero-based ``rounds`` (default: all).

    All rounds share a single scan. Margins are accumulated within each row, then pre-aggregated by
    round and value before the shuffle.
    """
    rounds = rounds or range(model.getNumTrees)
    if rounds.start:
        df = _transform(
            _slice_ensemble(model, range(rounds.start)), df, rawPredictionCol="before"
        )
        df = df.withColumn("before", vector_to_array("before")[1])
    else:
        df = df.selectExpr("*", "0D AS before")
    block_model = _slice_ensemble(model, rounds)
    leaf_values = f"from_json({literal(json.dumps(_parse_leaf_values(block_model)))}, 'array<array<double>>')"
    cumulative_margins = f"""
        aggregate(transform(leaves, (leaf, tree) -> {leaf_values}[tree][leaf]),
                  array(before),
                  (so_far, step) -> array_append(so_far, element_at(so_far, -1) + step),
                  so_far -> slice(so_far, 2, {len(rounds)}))"""
    margins = (
        predict_leaf_indices(block_model, df, [LABEL, "before"])
        .selectExpr(LABEL, f"{evaluate_once(cumulative_margins)} AS margins")
        .selectExpr(LABEL, "posexplode_outer(margins) AS (tree, margin)")
    )
    aucs = dict(
        roc_auc(margins, "margin", ["tree"], MARGIN_BAND)
        .select("tree", "auc")
        .collect()
    )
    return [aucs.get(tree) for tree in range(len(rounds))]


def with_probability(
    model: GBTClassificationModel, df: DataFrame, name: str
) -> DataFrame:
    """Add the predicted probability of default as column ``name``."""
    scored_df = _transform(model, df, probabilityCol=name)
    return scored_df.withColumn(name, vector_to_array(name)[1])


def predict_leaf_indices(
    model: GBTClassificationModel, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``leaves``, each row's left-to-right leaf index per tree."""
    leaves = vector_to_array("leaves").cast("array<int>").alias("leaves")
    return _transform(model, df, leafCol="leaves").select(*keep, leaves)


def _transform(
    model: GBTClassificationModel, df: DataFrame, **outputs: str
) -> DataFrame:
    """Apply the model, adding only the requested output columns."""
    disabled = dict.fromkeys(("rawPredictionCol", "probabilityCol", "leafCol"), "")
    columns = {
        "featuresCol": VECTOR_COL,
        "predictionCol": "_prediction",
        **disabled,
        **outputs,
    }
    params = {model.getParam(name): value for name, value in columns.items()}
    return model.transform(df, params).drop("_prediction")


def _max_cardinality(train_df: DataFrame, n_rows: int) -> int:
    cardinalities = get_categorical_cardinalities(train_df)
    if invalid_cols := [
        name for name, n_levels in cardinalities.items() if n_levels > n_rows
    ]:
        raise InputError(
            f"The {n_rows} training rows are fewer than the categories of {', '.join(invalid_cols)}."
        )
    return max(cardinalities.values(), default=0)


def _build_classifier(
    settings: BoostingSettings, max_cardinality: int
) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=VECTOR_COL,
        labelCol=LABEL,
        weightCol="weight",
        stepSize=settings.learning_rate,
        maxDepth=math.ceil(math.log2(settings.n_leaves)),
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.column_sample)),
        maxBins=max(settings.n_bins, max_cardinality),
        seed=settings.seed,
    )


def _parse_leaf_values(model: GBTClassificationModel) -> list[list[float]]:
    """Return each leaf's margin contribution, per tree.

    PySpark exposes leaf values only through the model's debug string.
    """
    tree_dumps = re.split(r"^ +Tree \d+ ", model.toDebugString, flags=re.MULTILINE)[1:]
    return [
        [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree_dump)]
        for tree_dump, weight in zip(tree_dumps, model.treeWeights, strict=True)
    ]


def _slice_ensemble(
    model: GBTClassificationModel, rounds: range
) -> GBTClassificationModel:
    """Build a model from the trees in ``rounds``. Only the JVM class can be built from trees."""
    gateway = SparkContext._gateway
    java_model = model._java_obj
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(rounds))
    gateway.jvm.System.arraycopy(
        java_model.trees(), rounds.start, trees, 0, len(rounds)
    )
    weights = gateway.new_array(gateway.jvm.double, len(rounds))
    gateway.jvm.System.arraycopy(
        java_model.treeWeights(), rounds.start, weights, 0, len(rounds)
    )
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(
            model.uid, trees, weights, model.numFeatures, model.numClasses
        )
    )
