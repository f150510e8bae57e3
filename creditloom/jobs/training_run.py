"""A resumable, cross-validated training run of the risk model, persisted to a directory."""

import logging
from collections.abc import Iterable
from dataclasses import asdict
from functools import cached_property, partial
from statistics import fmean, pstdev

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import InputError, ArtifactNotFoundError
from creditloom.features.assembly import get_feature_names, build_risk_inputs
from creditloom.features.store import FeatureStore, summarise_history
from creditloom.models import importance
from creditloom.models.boosting import (
    RISK_MODEL,
    BoostingSettings,
    FitResult,
    fit_boosted_trees,
    get_fit_parallelism,
    with_probability,
)
from creditloom.models.bundle import ModelBundle, get_latest_bundle_version
from creditloom.models.vectors import (
    VECTOR_COL,
    get_training_partition_count,
    repartition_deterministically,
    vector_features,
    vectorise,
)
from creditloom.operators.costs import (
    DEFAULT_COSTS,
    CostAssumptions,
    cost_curve,
    select_min_loss,
)
from creditloom.operators.encoding import Vocabulary, fit_category_codes
from creditloom.operators.frames import create_local_df, text_columns, union_with_label
from creditloom.operators.metrics import roc_auc
from creditloom.operators.sampling import N_FOLDS, with_folds
from creditloom.parallel import run_concurrently, map_concurrently
from creditloom.sources import files
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, LABEL, TRAINING_TABLES
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import Table
from creditloom.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

FOLDS = range(1, N_FOLDS + 1)


class TrainingRun:
    """Manages the stages of a training run and the artifacts they write.

    ::

        run.json         settings, cost assumptions and signatures of the input tables
        feature_store/   the six history aggregates
        vocabulary/      category codes for the string columns
        examples/        client, label, amounts, fold and feature vector
        folds/<k>/       the fold's model and its holdout predictions
        bundle/          the model bundle used for scoring

    A stage is complete only once its marker is written, and completed stages are skipped.
    ``train`` can therefore start a new run or resume one that was interrupted at any point.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = FeatureStore(spark, f"{folder}/feature_store")
        self.bundle_dir = f"{folder}/bundle"
        self._manifest_path = f"{folder}/run.json"
        self._vocabulary = Table(spark, f"{folder}/vocabulary")
        self._examples = Table(spark, f"{folder}/examples")
        self._ordered: DataFrame | None = None
        self._fitted: dict[int, GBTClassificationModel] = {}

    def train(
        self,
        sources: SourceCatalog,
        settings: BoostingSettings = RISK_MODEL,
        costs: CostAssumptions = DEFAULT_COSTS,
    ) -> ModelBundle:
        """Run all incomplete stages and return the model bundle."""
        self.start(sources, settings, costs)
        self.build_features(sources)
        self.fit_folds()
        return self.finish()

    def start(
        self,
        sources: SourceCatalog,
        settings: BoostingSettings = RISK_MODEL,
        costs: CostAssumptions = DEFAULT_COSTS,
    ) -> None:
        """Write the run manifest, or validate the config and inputs against an existing one."""
        manifest = {
            "settings": asdict(settings),
            "cost_assumptions": asdict(costs),
            "categories": text_columns(
                sources.require(TRAINING_TABLES)["application_train"]
            ),
            "inputs": sources.signatures(TRAINING_TABLES),
        }
        if not files.exists(self.spark, self._manifest_path):
            files.write_json(self.spark, self._manifest_path, manifest)
        elif changed_keys := [
            key for key in manifest if manifest[key] != self._manifest[key]
        ]:
            raise InputError(
                f"The run in {self.folder} was started with other {' and '.join(changed_keys)};"
                " give a new run a folder of its own."
            )

    def build_features(self, sources: SourceCatalog) -> None:
        """Save the features and the fold assignment. No later stage reads the source tables."""
        if self._examples.exists():
            return
        applications = sources["application_train"]

        def save_vocabulary() -> None:
            if not self._vocabulary.exists():
                self._vocabulary.replace(
                    fit_category_codes(applications, text_columns(applications))
                )

        def save_history() -> None:
            self.store.save(summarise_history(sources, self.store.unsaved()))

        run_concurrently(self.spark, save_vocabulary, save_history)
        folds = with_folds(
            applications.select(CLIENT_KEY, LABEL), seed=self.settings.seed
        ).drop(LABEL)
        tables = {**self.store.load(), "folds": folds}
        n_rows = applications.count()
        inputs = build_risk_inputs(
            applications, self.vocabulary, tables, get_training_partition_count(n_rows)
        )
        passthrough_cols = [CLIENT_KEY, LABEL, "fold", "amt_annuity", "amt_credit"]
        vectors = vectorise(
            inputs, get_feature_names(inputs, ["fold"]), passthrough_cols
        )
        ordered_df = cut_lineage(repartition_deterministically(vectors, n_rows))
        self._examples.replace(ordered_df)
        self._ordered = ordered_df

    def fit_folds(self, folds: Iterable[int] = FOLDS) -> list[int]:
        """Fit any unsaved folds, concurrently if they are small, and return their numbers.

        If folds may exceed the initial round budget, a pilot fold runs first to set the budget
        for the rest.
        """
        missing_folds = [
            fold for fold in folds if self._attempts(fold).current() is None
        ]
        if not missing_folds:
            return missing_folds
        examples = self._take_examples()
        pending_folds = missing_folds
        expected_rounds = None
        if self.settings.first_budget() < self.settings.max_rounds:
            pilot_fold, *pending_folds = missing_folds
            expected_rounds = len(
                self._fit_fold(examples, None, pilot_fold).holdout_aucs
            )
        fit_fold = partial(self._fit_fold, examples, expected_rounds)
        map_concurrently(
            self.spark, fit_fold, pending_folds, get_fit_parallelism(examples)
        )
        return missing_folds

    def finish(self) -> ModelBundle:
        """Select the minimum-loss threshold from out-of-fold predictions and save the bundle."""
        if self.is_finished():
            return self.load_bundle()
        threshold = select_min_loss(self.cost_curve()).first().threshold
        models = list(map_concurrently(self.spark, self._model, FOLDS).values())
        bundle = ModelBundle(
            models, self.vocabulary, self.features, threshold, self.costs
        )
        bundle.save(self.spark, self.bundle_dir)
        log.info(
            "Saved the model with threshold %.4f in %s", threshold, self.bundle_dir
        )
        return bundle

    def is_finished(self) -> bool:
        """Return whether the model bundle is saved and ready for scoring."""
        return ModelBundle.is_saved(self.spark, self.bundle_dir)

    def load_bundle(self) -> ModelBundle:
        """Load the saved bundle from storage on every call."""
        return ModelBundle.load(self.spark, self.bundle_dir)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self._vocabulary.read(), self._manifest["categories"])

    @cached_property
    def features(self) -> list[str]:
        return vector_features(self._examples.read())

    @property
    def settings(self) -> BoostingSettings:
        return BoostingSettings(**self._manifest["settings"])

    @property
    def threshold(self) -> float:
        return get_latest_bundle_version(self.spark, self.bundle_dir).details[
            "threshold"
        ]

    @property
    def costs(self) -> CostAssumptions:
        return CostAssumptions(**self._manifest["cost_assumptions"])

    @cached_property
    def out_of_fold(self) -> DataFrame:
        """Every training row with its out-of-fold ``probability``."""
        return self.spark.read.parquet(
            *(f"{self._saved(fold).path}/held_out" for fold in FOLDS)
        )

    def cost_curve(self) -> DataFrame:
        """Compute the cost of each threshold on the out-of-fold predictions."""
        return cost_curve(self.out_of_fold, "probability", self.costs)

    def fold_summary(self) -> DataFrame:
        """Return per-fold class counts, best round and AUC, plus the mean, std and pooled AUC."""
        # Duplicate each row into a synthetic fold 0 to compute per-fold and pooled AUC together.
        exploded_df = self.out_of_fold.selectExpr(
            "explode(array(fold, 0)) AS fold", LABEL, "probability"
        )
        metrics = {
            row.fold: (row.n_repaid, row.n_defaults, row.auc)
            for row in roc_auc(exploded_df, "probability", ["fold"]).collect()
        }
        fold_metrics = {fold: metrics.get(fold, (0, 0, None)) for fold in FOLDS}
        aucs = [auc for *_, auc in fold_metrics.values() if auc is not None]
        auc_stats = (fmean(aucs), pstdev(aucs)) if aucs else (None, None)
        *_, pooled_auc = metrics[0]
        return create_local_df(
            self.spark,
            (
                (
                    fold,
                    *class_counts,
                    self._saved(fold).details["best_round"],
                    auc,
                    *auc_stats,
                    pooled_auc,
                )
                for fold, (*class_counts, auc) in fold_metrics.items()
            ),
            "fold int, n_repaid bigint, n_defaults bigint, best_round int, auc double,"
            " auc_mean double, auc_std double, pooled_auc double",
        )

    def tree_nodes(self, folds: Iterable[int] = FOLDS) -> DataFrame:
        """Return the tree nodes of each fold's model, labelled with a ``fold`` column."""

        def load_nodes(fold: int) -> DataFrame:
            return importance.tree_nodes(self.spark, f"{self._saved(fold).path}/model")

        return union_with_label(map_concurrently(self.spark, load_nodes, folds), "fold")

    def split_importances(self) -> DataFrame:
        """Rank all features by split count in the last fold's model."""
        return importance.rank_by_split_count(self.tree_nodes([N_FOLDS]), self.features)

    @cached_property
    def _manifest(self) -> dict:
        if not files.exists(self.spark, self._manifest_path):
            raise ArtifactNotFoundError(
                f"No training run was started in {self.folder}."
            )
        return files.read_json(self.spark, self._manifest_path)

    def _take_examples(self) -> DataFrame:
        """Return the examples in deterministic order; only a resumed run needs to repartition.

        Every fold scans them several times. A checkpoint is faster to decode than the saved
        table and, unlike a cache, leaves memory free for MLlib's binned rows.
        """
        ordered_df, self._ordered = self._ordered, None
        if ordered_df is not None:
            return ordered_df
        saved_df = self._examples.read()
        return cut_lineage(repartition_deterministically(saved_df, saved_df.count()))

    def _fit_fold(
        self, examples: DataFrame, expected_rounds: int | None, fold: int
    ) -> FitResult:
        train_df = examples.filter(f"fold <> {fold}")
        holdout_df = examples.filter(f"fold = {fold}")
        result = fit_boosted_trees(train_df, holdout_df, self.settings, expected_rounds)

        path = self._attempts(fold).next_path()
        result.model.save(f"{path}/model")
        scored_df = with_probability(result.model, holdout_df, "probability")
        scored_df.drop(VECTOR_COL).write.parquet(f"{path}/held_out")
        self._attempts(fold).finish(
            path, {"best_round": result.best_round, "aucs": result.holdout_aucs}
        )
        log.info(
            "Fold %d: AUC %s with %d trees", fold, result.holdout_auc, result.best_round
        )
        self._fitted[fold] = result.model
        return result

    def _model(self, fold: int) -> GBTClassificationModel:
        if fold in self._fitted:
            return self._fitted[fold]
        return GBTClassificationModel.load(f"{self._saved(fold).path}/model")

    def _attempts(self, fold: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/folds/{fold}")

    def _saved(self, fold: int) -> Version:
        version = self._attempts(fold).current()
        if version is None:
            raise ArtifactNotFoundError(
                f"Fold {fold} of the run in {self.folder} is not fitted yet."
            )
        return version
