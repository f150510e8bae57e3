"""Model bundle with the artifacts needed for scoring: models, vocabulary, features and threshold."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import ArtifactNotFoundError
from creditloom.features.assembly import build_scoring_inputs
from creditloom.functions.sql import literal, evaluate_once, quote_identifier
from creditloom.models.boosting import with_probability
from creditloom.models.vectors import vectorise
from creditloom.operators.costs import CostAssumptions
from creditloom.operators.decisions import decision
from creditloom.operators.encoding import Vocabulary
from creditloom.parallel import run_concurrently, map_concurrently
from creditloom.sources import files
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.versions import Version, VersionedFolder

# These columns are overwritten when a batch is rescored.
RESULT_COLUMNS = ("probability", "threshold", "decision")


@dataclass(frozen=True)
class ModelBundle:
    """An ensemble with one model per fold, plus the artifacts needed to score raw applications."""

    models: Sequence[GBTClassificationModel]
    vocabulary: Vocabulary
    features: Sequence[str]
    threshold: float
    costs: CostAssumptions

    def score(
        self,
        batch_df: DataFrame,
        history: Mapping[str, DataFrame],
        id_cols: Sequence[str] = (CLIENT_KEY,),
        keep: Sequence[str] | None = None,
        per_fold: bool = False,
    ) -> DataFrame:
        """Add ``probability``, ``threshold`` and ``decision`` columns to raw applications.

        ``id_cols`` must uniquely identify a row. ``keep`` selects the input columns to pass
        through unchanged (all by default), and ``per_fold`` adds ``fold_probabilities``.
        Each row is scored independently.
        """
        passthrough_cols = ", ".join(
            quote_identifier(name)
            for name in keep or batch_df.columns
            if name not in RESULT_COLUMNS
        )
        packed_df = batch_df.selectExpr("*", f"struct({passthrough_cols}) AS _kept")
        inputs_df = build_scoring_inputs(packed_df, self.vocabulary, history, id_cols)
        return self.predict(vectorise(inputs_df, self.features, ["_kept"])).selectExpr(
            "_kept.*",
            *(["fold_probabilities"] if per_fold else []),
            "probability",
            f"{literal(self.threshold)} AS threshold",
            "decision",
        )

    def predict(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``fold_probabilities``, their mean as ``probability``, and the ``decision``."""
        fold_cols = [f"_probability_{fold}" for fold in range(len(self.models))]
        for model, name in zip(self.models, fold_cols):
            vectors_df = with_probability(model, vectors_df, name)
        array_expr = evaluate_once(f"array({', '.join(fold_cols)})")
        sum_expr = " + ".join(
            f"fold_probabilities[{index}]" for index in range(len(fold_cols))
        )
        return (
            vectors_df.selectExpr("*", f"{array_expr} AS fold_probabilities")
            .selectExpr("*", f"({sum_expr}) / {len(fold_cols)} AS probability")
            .selectExpr("*", f"{decision('probability', self.threshold)} AS decision")
            .drop(*fold_cols)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new bundle version, writing ``metadata.json`` last as the commit marker."""
        versions = _versions(spark, folder)
        path = versions.next_path()
        run_concurrently(
            spark,
            partial(self.vocabulary.entries.write.parquet, f"{path}/vocabulary"),
            *(
                partial(model.save, f"{path}/models/{fold}")
                for fold, model in enumerate(self.models, 1)
            ),
        )
        metadata = {
            "threshold": self.threshold,
            "cost_assumptions": asdict(self.costs),
            "n_models": len(self.models),
            "categories": self.vocabulary.columns,
            "features": list(self.features),
        }
        versions.finish(path, metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelBundle":
        """Load the latest committed bundle using only its saved files."""
        version = get_latest_bundle_version(spark, folder)
        metadata = version.details
        model_paths = [
            f"{version.path}/models/{fold}"
            for fold in range(1, metadata["n_models"] + 1)
        ]
        vocabulary_path = f"{version.path}/vocabulary"
        if missing_paths := [
            path
            for path in (*model_paths, vocabulary_path)
            if not files.exists(spark, path)
        ]:
            raise ArtifactNotFoundError(
                f"The model bundle is incomplete; missing: {', '.join(missing_paths)}."
            )
        return cls(
            list(
                map_concurrently(
                    spark, GBTClassificationModel.load, model_paths
                ).values()
            ),
            Vocabulary(spark.read.parquet(vocabulary_path), metadata["categories"]),
            metadata["features"],
            metadata["threshold"],
            CostAssumptions(**metadata["cost_assumptions"]),
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a committed bundle."""
        return _versions(spark, folder).current() is not None


def get_latest_bundle_version(spark: SparkSession, folder: str) -> Version:
    """Return the path and metadata of the latest committed bundle."""
    version = _versions(spark, folder).current()
    if version is None:
        raise ArtifactNotFoundError(
            f"There is no model metadata in {folder}; train a model first."
        )
    return version


def _versions(spark: SparkSession, folder: str) -> VersionedFolder:
    return VersionedFolder(spark, folder, marker="metadata.json")
