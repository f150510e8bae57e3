"""Main training job: build a model, decision threshold and reports from the eight source tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.backfill import build_point_in_time_features
from creditloom.features.store import FeatureStore, summarise_history
from creditloom.functions.arithmetic import total
from creditloom.functions.sql import literal
from creditloom.jobs.training_run import FOLDS, TrainingRun
from creditloom.models.boosting import RISK_MODEL, BoostingSettings
from creditloom.models.bundle import ModelBundle
from creditloom.operators.costs import DEFAULT_COSTS, CostAssumptions, select_min_loss
from creditloom.operators.frames import create_local_df
from creditloom.operators.metrics import roc_auc
from creditloom.operators.profiling import class_balance, null_profile
from creditloom.parallel import run_concurrently
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, HISTORY_TABLES, LABEL, SOURCE_TABLES
from creditloom.sources.tables import Table, write_report
from creditloom.sources.versions import VersionedFolder

DASHBOARD_FEATURES = 25


def build_feature_store(
    spark: SparkSession, input_dir: str, store_dir: str, file_format: str = "parquet"
) -> FeatureStore:
    """Aggregate each of the six history tables to one row per client and save the results.

    Point ``store_dir`` at a run's ``feature_store`` to refresh scoring features without retraining.
    """
    store = FeatureStore(spark, store_dir, file_format)
    store.save(
        summarise_history(SourceCatalog(spark, input_dir).require(HISTORY_TABLES))
    )
    return store


def backfill_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write point-in-time contract history features for every previous application."""
    features = build_point_in_time_features(SourceCatalog(spark, input_dir))
    return Table(spark, f"{output_dir}/backfilled_features").replace(features)


def train_risk_model(
    spark: SparkSession,
    input_dir: str,
    run_dir: str,
    settings: BoostingSettings = RISK_MODEL,
    costs: CostAssumptions = DEFAULT_COSTS,
) -> DataFrame:
    """Train the risk model, or resume an interrupted run, and write its reports.

    Returns a probability and the threshold for every application. ``train`` rows get out-of-fold
    predictions, and ``test`` rows are scored by the full ensemble.
    """
    sources = SourceCatalog(spark, input_dir)
    tables = sources.require(SOURCE_TABLES)
    run = TrainingRun(spark, run_dir)
    run.start(sources, settings, costs)
    reports_dir = f"{run_dir}/reports"

    def cross_validate() -> None:
        run.build_features(sources)
        run.fit_folds()

    def finalise_and_score() -> tuple[ModelBundle, DataFrame]:
        bundle = run.finish()
        return bundle, write_submission(run, bundle, tables["application_test"])

    run_concurrently(
        spark,
        cross_validate,
        lambda: write_report(null_profile(tables), f"{reports_dir}/null_profile"),
        lambda: write_report(
            class_balance(tables["application_train"]), f"{reports_dir}/classes"
        ),
    )
    (bundle, submission), *_ = run_concurrently(
        spark,
        finalise_and_score,
        lambda: write_importances(run),
        lambda: write_report(run.fold_summary(), f"{reports_dir}/fold_auc"),
        lambda: write_report(
            run.cost_curve().orderBy("grid_index"), f"{reports_dir}/cost_curve"
        ),
    )
    train_df = run.out_of_fold.selectExpr(
        "'train' AS dataset", CLIENT_KEY, LABEL, "fold", "probability"
    )
    test_df = submission.selectExpr(
        "'test' AS dataset", CLIENT_KEY, f"{LABEL} AS probability"
    )
    return train_df.unionByName(test_df, allowMissingColumns=True).selectExpr(
        "*", f"{literal(bundle.threshold)} AS threshold"
    )


def write_submission(
    run: TrainingRun, bundle: ModelBundle, applicants: DataFrame
) -> DataFrame:
    """Write and return the submission CSV: client id and ensemble probability as ``target``."""
    scored_df = bundle.score(applicants, run.store.load(), keep=[CLIENT_KEY])
    submission = scored_df.selectExpr(CLIENT_KEY, f"probability AS {LABEL}")
    return Table(run.spark, f"{run.folder}/submission", "csv").replace(submission)


def write_importances(run: TrainingRun) -> DataFrame:
    """Write the last fold's split counts with their source tags as CSV; return the full ranking."""
    ranking = run.split_importances()
    report_df = ranking.select("feature", "importance", "source")
    write_report(report_df, f"{run.folder}/reports/feature_importance")
    return ranking


def publish_dashboard(spark: SparkSession, input_dir: str, run_dir: str) -> DataFrame:
    """Write a completed run's dashboard data as JSON and return one row of headline metrics.

    The metrics are optimistic: early stopping and threshold selection use the same holdout rows.
    """
    if (profile_table := Table(spark, f"{run_dir}/reports/null_profile")).exists():
        profile_df = profile_table.read()
    else:
        profile_df = null_profile(
            SourceCatalog(spark, input_dir).require(SOURCE_TABLES)
        )
    run = TrainingRun(spark, run_dir)
    oof_df, costs = run.out_of_fold, run.costs
    defaulted_credit = total(f"IF({LABEL} = 1, amt_credit, NULL)")

    (
        oof_metrics,
        min_loss_row,
        exposure,
        class_distribution,
        table_profiles,
        top_features,
    ) = run_concurrently(
        spark,
        lambda: roc_auc(oof_df, "probability").first(),
        lambda: select_min_loss(run.cost_curve()).first(),
        lambda: oof_df.selectExpr(defaulted_credit).first()[0],
        lambda: class_balance(oof_df).collect(),
        lambda: {row.table_name: row for row in profile_df.collect()},
        lambda: run.split_importances().drop("total").head(DASHBOARD_FEATURES),
    )
    headline = {
        "n_train": oof_metrics.n_repaid + oof_metrics.n_defaults,
        "n_test": table_profiles["application_test"].n_rows,
        "n_defaults": oof_metrics.n_defaults,
        "n_features": len(run.features),
        "n_folds": len(FOLDS),
        "oof_auc": oof_metrics.auc,
        **{
            name: min_loss_row[name]
            for name in ("threshold", "tn", "fp", "fn", "tp", "prejuizo_total")
        },
        "approve_all_loss": (1 - costs.recovery_rate) * exposure,
    }
    dashboard = VersionedFolder(spark, f"{run_dir}/dashboard", marker="dashboard.json")
    dashboard.finish(
        dashboard.next_path(),
        {
            "headline": headline,
            "cost_assumptions": asdict(costs),
            "class_distribution": [row.asDict() for row in class_distribution],
            "table_profiles": [row.asDict() for row in table_profiles.values()],
            "top_features": [row.asDict() for row in top_features],
        },
    )
    return create_local_df(
        spark,
        [tuple(headline.values())],
        "n_train bigint, n_test bigint, n_defaults bigint, n_features int, n_folds int,"
        " oof_auc double, threshold double, tn bigint, fp bigint, fn bigint, tp bigint,"
        " prejuizo_total double, approve_all_loss double",
    )
