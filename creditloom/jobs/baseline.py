"""Train a baseline model on raw applications and installment features, with holdout evaluation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import ArtifactNotFoundError
from creditloom.features.assembly import build_baseline_inputs
from creditloom.functions.sql import literal
from creditloom.jobs.installments import load_or_compute_features
from creditloom.models import importance
from creditloom.models.boosting import (
    BASELINE_MODEL,
    BoostingSettings,
    FitResult,
    auc_by_round,
    with_probability,
)
from creditloom.models.experiments import (
    HOLDOUT,
    TRAIN,
    fit_on_holdout,
    build_holdout_examples,
)
from creditloom.models.vectors import get_training_partition_count, vector_features
from creditloom.operators.frames import create_local_df
from creditloom.operators.metrics import ranking_metrics
from creditloom.operators.sampling import split_balance
from creditloom.parallel import run_concurrently
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, LABEL
from creditloom.sources.tables import Table, write_report
from creditloom.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

TOP_FEATURES = 15


@dataclass(frozen=True)
class FittedBaseline:
    """A fitted baseline model and its examples. Reports are written to ``output_dir``."""

    examples: DataFrame
    fit: FitResult
    settings: BoostingSettings
    model_path: str
    output_dir: str

    def evaluate(self) -> DataFrame:
        """Write the split assignments and holdout metrics, and return all applications with both.

        The probability is null for rows outside the holdout set.
        """
        scored_df = with_probability(self.fit.model, self.examples, "risk").selectExpr(
            CLIENT_KEY, LABEL, "split", f"IF({HOLDOUT}, risk, NULL) AS probability"
        )
        scored_df = Table(scored_df.sparkSession, f"{self.output_dir}/scored").replace(
            scored_df
        )
        write_report(split_balance(scored_df), f"{self.output_dir}/split_balance")
        metrics_df = ranking_metrics(
            scored_df.filter(HOLDOUT), "probability"
        ).selectExpr("*", f"{self.fit.best_round} AS best_round")
        metrics = write_report(metrics_df, f"{self.output_dir}/holdout_metrics").first()
        log.info(
            "Holdout AUC %s, average precision %s",
            metrics.auc,
            metrics.average_precision,
        )
        return scored_df.selectExpr(
            "*",
            f"double({literal(metrics.auc)}) AS roc_auc",
            f"double({literal(metrics.average_precision)}) AS average_precision",
        )

    def rank_features(self) -> DataFrame:
        """Rank features by total gain, write the full and top-15 reports, and return the ranking."""
        nodes_df = importance.tree_nodes(self.examples.sparkSession, self.model_path)
        ranking_df = importance.rank_by_gain(
            nodes_df, vector_features(self.examples)
        ).selectExpr(
            "feature",
            "importance",
            "importance_rank",
            f"importance_rank <= {TOP_FEATURES} AS in_top_{TOP_FEATURES}",
        )
        top_features_df = ranking_df.filter(f"in_top_{TOP_FEATURES}").drop(
            f"in_top_{TOP_FEATURES}"
        )
        importance_df = ranking_df.select("feature", "importance")
        write_report(importance_df, f"{self.output_dir}/feature_importance")
        write_report(top_features_df, f"{self.output_dir}/top_features")
        return ranking_df

    def learning_curve(self) -> DataFrame:
        """Write train and holdout AUC per round until training stopped, flagging the best round."""
        train_aucs = [
            auc
            for block in self.settings.blocks(range(len(self.fit.holdout_aucs)))
            for auc in auc_by_round(self.fit.grown, self.examples.filter(TRAIN), block)
        ]
        stopping_params = (self.settings.max_rounds, self.settings.patience)
        rows = (
            (round_no, *aucs, round_no == self.fit.best_round, *stopping_params)
            for round_no, aucs in enumerate(zip(train_aucs, self.fit.holdout_aucs), 1)
        )
        curve_df = create_local_df(
            self.examples.sparkSession,
            rows,
            "round_no int, train_auc double, holdout_auc double, is_best boolean,"
            " max_rounds int, patience int",
        )
        return write_report(curve_df, f"{self.output_dir}/learning_curve")


def fit_baseline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: BoostingSettings = BASELINE_MODEL,
    features_dir: str | None = None,
) -> FittedBaseline:
    """Fit the baseline model and save it, truncated to the best round.

    Installment features exported to ``features_dir`` are reused instead of being recomputed.
    """
    sources = SourceCatalog(spark, input_dir)
    applications_df = sources["application_train"]
    features_df = load_or_compute_features(sources, features_dir)
    inputs_df, levels = build_baseline_inputs(
        applications_df,
        features_df,
        get_training_partition_count(applications_df.count()),
    )
    examples_df = build_holdout_examples(
        applications_df, inputs_df, levels, settings.seed
    )
    fit_result = fit_on_holdout(examples_df, settings)
    model_versions = VersionedFolder(spark, f"{output_dir}/model")
    model_path = model_versions.next_path()
    fit_result.model.save(model_path)
    model_versions.finish(
        model_path,
        {"best_round": fit_result.best_round, "features": vector_features(examples_df)},
    )
    return FittedBaseline(examples_df, fit_result, settings, model_path, output_dir)


def train_baseline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: BoostingSettings = BASELINE_MODEL,
    features_dir: str | None = None,
) -> DataFrame:
    """Train the baseline model and write its metrics, learning curve and feature importance."""
    baseline = fit_baseline(spark, input_dir, output_dir, settings, features_dir)
    evaluation_df, *_ = run_concurrently(
        spark, baseline.evaluate, baseline.rank_features, baseline.learning_curve
    )
    success_markers = VersionedFolder(spark, f"{output_dir}/finished")
    success_markers.finish(
        success_markers.next_path(),
        {"model": _get_version_from_path(baseline.model_path)},
    )
    return evaluation_df


class BaselineRun:
    """Read-only access to the artifacts written by ``train_baseline``. Never triggers training."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.folder = run_dir

    def is_finished(self) -> bool:
        """Check whether all reports have been written for the latest model version."""
        model_version, marker = (
            VersionedFolder(self.spark, f"{self.folder}/{name}").current()
            for name in ("model", "finished")
        )
        return bool(model_version and marker) and marker.details[
            "model"
        ] == _get_version_from_path(model_version.path)

    def read(self, table_name: str) -> DataFrame:
        """Read an output table; ``scored`` contains each application's split and probability."""
        if not self.is_finished():
            raise ArtifactNotFoundError(
                f"There is no finished baseline run in {self.folder}."
            )
        return Table(self.spark, f"{self.folder}/{table_name}").read()

    def report(self) -> DataFrame:
        """Return a one-row summary of the splits, AUC per round, holdout metrics and top features."""
        stats_by_split = {
            row.split: row.asDict() for row in self.read("split_balance").collect()
        }
        split_stats = [
            stats_by_split.get(name, {"split_rows": 0}) for name in ("train", "holdout")
        ]
        curve = sorted(self.read("learning_curve").collect())
        metrics = self.read("holdout_metrics").first()
        summary_row = (
            *(stats["split_rows"] for stats in split_stats),
            *(stats.get("split_default_rate") for stats in split_stats),
            *(
                self.read("feature_importance").count(),
                curve[0].max_rounds,
                curve[0].patience,
            ),
            *(
                [point[name] for point in curve]
                for name in ("train_auc", "holdout_auc")
            ),
            *(metrics.best_round, metrics.auc, metrics.average_precision),
            [
                row.feature
                for row in self.read("top_features").sort("importance_rank").collect()
            ],
        )
        return create_local_df(
            self.spark,
            [summary_row],
            "n_train bigint, n_holdout bigint, train_default_rate double,"
            " holdout_default_rate double, n_features int, max_rounds int, patience int,"
            " train_auc array<double>, holdout_auc array<double>, best_round int, roc_auc double,"
            " average_precision double, top_features array<string>",
        )


def _get_version_from_path(path: str) -> str:
    return path.rpartition("/")[2]
