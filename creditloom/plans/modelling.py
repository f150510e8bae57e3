"""Queries that train, evaluate and apply the credit default models.

Every query accepts model settings. The defaults keep runs short by using fewer and smaller trees
than the jobs. Queries that only need a trained model reuse the latest one saved by this Spark
application for the same tables and settings, and train one if none exists.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.assembly import build_risk_inputs
from creditloom.features.store import summarise_history
from creditloom.functions.sql import literal, literals
from creditloom.jobs import baseline, review, scoring, training, uploads
from creditloom.jobs.registry import RunRegistry
from creditloom.jobs.rescoring import IncrementalDecisions
from creditloom.jobs.training_run import TrainingRun
from creditloom.models import experiments, importance
from creditloom.models.boosting import BASELINE_MODEL, RISK_MODEL, BoostingSettings
from creditloom.models.vectors import get_training_partition_count
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.frames import collect_timestamp_literal
from creditloom.parallel import run_concurrently
from creditloom.plans.layout import compact_forms
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, LABEL, SOURCE_TABLES, TRAINING_TABLES
from creditloom.sources.scratch import scratch_folder, shared_folder

SHORT_RISK_MODEL = RISK_MODEL.shortened()
SHORT_BASELINE = BASELINE_MODEL.shortened()
# Queries that depend on early stopping keep the full round limit and only reduce the patience.
IMPATIENT_RISK_MODEL = replace(RISK_MODEL, patience=3)
IMPATIENT_BASELINE = replace(BASELINE_MODEL, patience=3)


def saved_run(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> TrainingRun:
    """Return the completed run for these tables and settings, training one if none exists."""
    return _get_run_registry(spark, data_dir).finished_run(settings)


def risk_model_training(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Run the training job, and return every application's probability and the threshold."""
    run = _get_run_registry(spark, data_dir).new_run(settings)
    return training.train_risk_model(spark, data_dir, run.folder, settings)


def training_resume(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Stop a run after two folds, resume it from its saved artifacts, and flag the reused folds."""
    sources = SourceCatalog(spark, data_dir)
    partial_run = TrainingRun(spark, scratch_folder(spark, "training"))
    partial_run.start(sources, settings)
    partial_run.build_features(sources)
    partial_run.fit_folds([1, 2])

    resumed_run = TrainingRun(spark, partial_run.folder)
    new_folds = resumed_run.fit_folds()
    return resumed_run.out_of_fold.selectExpr(
        CLIENT_KEY,
        LABEL,
        "fold",
        "probability",
        f"fold NOT IN ({literals(new_folds)}) AS reused",
    )


def model_bundle_roundtrip(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Score new applicants with the ensemble before and after a save/load round trip."""
    sources = SourceCatalog(spark, data_dir)
    run = _get_run_registry(spark, data_dir).new_run(settings)
    trained_bundle = run.train(sources, settings)
    loaded_bundle = run.load_bundle()
    history = run.store.load()
    before_df = trained_bundle.score(
        sources["application_test"], history, keep=[CLIENT_KEY]
    )
    after_df = loaded_bundle.score(
        sources["application_test"], history, keep=[CLIENT_KEY], per_fold=True
    )
    return (
        before_df.selectExpr(CLIENT_KEY, "probability AS probability_before")
        .join(after_df, CLIENT_KEY)
        .selectExpr(
            *(CLIENT_KEY, "probability_before", "fold_probabilities"),
            "probability AS probability_after",
            "threshold",
            f"{len(loaded_bundle.features)} AS n_features",
            f"{literal(loaded_bundle.costs.recovery_rate)} AS recovery_rate",
            f"{loaded_bundle.costs.term_months} AS term_months",
        )
    )


def training_run_report(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Publish the run's dashboard data, and return its summary metrics."""
    return training.publish_dashboard(
        spark, data_dir, saved_run(spark, data_dir, settings).folder
    )


def fold_auc_summary(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Return each fold's validation AUC and best iteration, and the variation across folds."""
    return saved_run(spark, data_dir, settings).fold_summary()


def model_cost_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Return out-of-fold misclassifications and their cost at each of 300 thresholds."""
    return saved_run(spark, data_dir, settings).cost_curve()


def submission(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Write each new applicant's ID and ensemble probability to CSV, and return the written rows."""
    run = saved_run(spark, data_dir, settings)
    applicants_df = SourceCatalog(spark, data_dir)["application_test"]
    return training.write_submission(run, run.load_bundle(), applicants_df)


def split_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Rank the risk model's features by split count in the last fold's trees."""
    return training.write_importances(saved_run(spark, data_dir, settings)).selectExpr(
        "feature", "importance", "source", "importance_rank", "total AS total_splits"
    )


def top_features_by_source(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Return the risk model's top 25 overall, application and history features by split count."""
    return importance.select_top_by_source(
        saved_run(spark, data_dir, settings).split_importances()
    )


def score_batch(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Run the scoring job, and return the new applicants with probability and decision."""
    run = saved_run(spark, data_dir, settings)
    output_dir = scratch_folder(spark, "scoring")
    return compact_forms(
        scoring.score_applicants(spark, data_dir, run.folder, output_dir)
    )


def score_uploaded_files(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Score the uploaded files from raw text, and return a decision per accepted record."""
    run = saved_run(spark, data_dir, settings)
    output_dir = scratch_folder(spark, "uploads")
    return uploads.score_uploads(spark, data_dir, run.folder, output_dir)


def decision_reason_codes(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Return the top three risk-increasing features for each reviewed or blocked applicant."""
    run = saved_run(spark, data_dir, settings)
    output_dir = scratch_folder(spark, "scoring")
    return scoring.explain_decisions(spark, data_dir, run.folder, output_dir)


def decision_fairness_audit(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Report the model's decisions and AUC by gender, age and credit bureau history."""
    sources = SourceCatalog(spark, data_dir)
    run = saved_run(spark, data_dir, settings)
    return review.audit_fairness(run, sources["application_train"], sources["bureau"])


def rescore_after_payment_load(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Score on earlier payment loads, refresh incrementally with the latest, and report changes."""
    sources = SourceCatalog(spark, data_dir)
    run = saved_run(spark, data_dir, settings)
    payments_df = sources["installments_payments"]
    prior_payments_df = payments_df.filter(
        f"loaded_at < {collect_timestamp_literal(payments_df, 'max(loaded_at)')}"
    )
    decision_table = IncrementalDecisions(
        spark, run.folder, scratch_folder(spark, "decisions")
    )
    decision_table.refresh(
        {**sources.require(SOURCE_TABLES), "installments_payments": prior_payments_df}
    )
    decision_table.refresh(sources)
    return decision_table.read()


def baseline_model_training(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_BASELINE
) -> DataFrame:
    """Run the baseline job, and return each application's split, probability and the metrics."""
    run = _get_run_registry(spark, data_dir).new_baseline(settings)
    return baseline.train_baseline(spark, data_dir, run.folder, settings)


def baseline_run_report(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_BASELINE
) -> DataFrame:
    """Return a one-row summary of a baseline run, built from its saved artifacts."""
    return _get_run_registry(spark, data_dir).finished_baseline(settings).report()


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = SHORT_RISK_MODEL,
    baseline_settings: BoostingSettings = SHORT_BASELINE,
) -> DataFrame:
    """Compare the risk model and baseline on the same holdout set, and report the better model."""
    registry = _get_run_registry(spark, data_dir)
    risk_run, baseline_run = run_concurrently(
        spark,
        lambda: registry.finished_run(settings),
        lambda: registry.finished_baseline(baseline_settings),
    )
    return review.compare_models(risk_run, baseline_run)


def early_stopping_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = IMPATIENT_BASELINE
) -> DataFrame:
    """Return the baseline's training and validation AUC for each completed boosting round."""
    return _fit_baseline(spark, data_dir, settings).learning_curve()


def gain_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_BASELINE
) -> DataFrame:
    """Rank the baseline's features by total split gain."""
    return _fit_baseline(spark, data_dir, settings).rank_features()


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = IMPATIENT_RISK_MODEL,
) -> DataFrame:
    """Grid search two learning rates and two tree sizes, reporting holdout AUCs and the best pair."""
    return experiments.search_hyperparameters(
        _build_risk_holdout(spark, data_dir), settings
    )


def history_source_ablation(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = SHORT_RISK_MODEL
) -> DataFrame:
    """Measure the AUC gain from each history source over an application-only model."""
    return experiments.ablate_history(_build_risk_holdout(spark, data_dir), settings)


def _get_run_registry(spark: SparkSession, data_dir: str) -> RunRegistry:
    return RunRegistry(
        SourceCatalog(spark, data_dir), f"{shared_folder(spark)}/training-runs"
    )


def _fit_baseline(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> baseline.FittedBaseline:
    return baseline.fit_baseline(
        spark, data_dir, scratch_folder(spark, "baseline"), settings
    )


def _build_risk_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = SourceCatalog(spark, data_dir).require(TRAINING_TABLES)
    applications_df = sources["application_train"]
    vocabulary = Vocabulary.learn(applications_df)
    history = summarise_history(sources)
    inputs = build_risk_inputs(
        applications_df,
        vocabulary,
        history,
        get_training_partition_count(applications_df.count()),
    )
    return experiments.build_holdout_examples(applications_df, inputs)
