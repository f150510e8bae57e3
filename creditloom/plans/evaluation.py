"""Ranking metrics, costs and decisions computed from external credit agency scores.

A higher agency score means lower risk. The same operators evaluate the trained models'
predicted probabilities.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.application import EXT_SOURCE_COLUMNS
from creditloom.functions.sql import literal
from creditloom.operators import costs, decisions, metrics
from creditloom.operators.calibration import calibrate
from creditloom.operators.decisions import AGENCY_RISK
from creditloom.operators.encoding import NULL_CATEGORY
from creditloom.operators.frames import (
    melt,
    numeric_columns,
    ensure_min_parallelism,
    fill_missing_keys,
)
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, LABEL

RECOVERY_PCTS = (0, 10, 20, 30, 40, 50)
TERMS_IN_MONTHS = (6, 12, 24, 36)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each agency score."""
    report = metrics.roc_auc(
        _load_agency_scores(spark, data_dir), "-value", ["score_name"]
    )
    return fill_missing_keys(
        report, "score_name", EXT_SOURCE_COLUMNS, ["n_defaults", "n_repaid"]
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of each agency score."""
    report = metrics.ranking_metrics(
        _load_agency_scores(spark, data_dir), "-value", ["score_name"]
    )
    return fill_missing_keys(
        report.drop("auc"), "score_name", EXT_SOURCE_COLUMNS, ["n_rows", "n_defaults"]
    )


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error and 95% confidence interval of each agency score's AUC."""
    report = metrics.auc_interval(
        _load_agency_scores(spark, data_dir), "-value", ["score_name"]
    )
    return fill_missing_keys(report, "score_name", EXT_SOURCE_COLUMNS)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall points at each distinct value of ``ext_source_2``."""
    points = metrics.roc_pr_points(
        _load_training_applications(spark, data_dir), "-ext_source_2"
    )
    return points.selectExpr("0 - risk AS cutoff", "* EXCEPT (risk)")


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the univariate AUC of each numeric feature in the training applications."""
    applications = _load_training_applications(spark, data_dir)
    columns = numeric_columns(applications, [CLIENT_KEY, LABEL])
    melted = melt(ensure_min_parallelism(applications), columns, keep=[LABEL])
    report = metrics.approximate_auc(melted, "value", ["column_name"])
    return fill_missing_keys(report, "column_name", columns, ["n_defaults", "n_repaid"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibrated probability of default for each value of ``ext_source_2``."""
    return calibrate(
        _load_training_applications(spark, data_dir),
        "ext_source_2",
        higher_is_riskier=False,
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute misclassification counts and costs at each of 300 agency risk thresholds."""
    return costs.cost_curve(_load_training_applications(spark, data_dir), AGENCY_RISK)


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agency risk threshold that minimises monetary loss."""
    return costs.select_min_loss(cost_curve(spark, data_dir)).drop("n_unpriced")


def confusion_at_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, with counts and amounts, at the minimum-loss threshold."""
    return costs.outcomes_at_optimum(
        _load_training_applications(spark, data_dir), AGENCY_RISK
    )


def cost_assumption_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal threshold and savings for 24 recovery rate and loan term combinations."""
    applications = _load_training_applications(spark, data_dir)
    return costs.assumption_sensitivity(
        applications, AGENCY_RISK, RECOVERY_PCTS, TERMS_IN_MONTHS
    )


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer type's loss at its own optimal threshold and at the global one."""
    segment_expr = f"coalesce(organization_type, {literal(NULL_CATEGORY)})"
    return costs.thresholds_by_segment(
        _load_training_applications(spark, data_dir), AGENCY_RISK, segment_expr
    )


def decision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new applicant an approve, review or block decision based on agency risk."""
    applicants = SourceCatalog(spark, data_dir)["application_test"]
    return decisions.with_agency_decision(applicants).select(
        CLIENT_KEY, "risk", "decision"
    )


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new applicants by decision."""
    return decisions.decision_mix(decision_bands(spark, data_dir))


def scored_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 earliest submissions with their amounts, agency risk and decision."""
    scored = decisions.with_agency_decision(
        SourceCatalog(spark, data_dir)["application_intake"]
    )
    return decisions.get_earliest_submissions(
        scored, [*decisions.PREVIEW_COLUMNS, "risk", "decision"]
    )


def _load_training_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceCatalog(spark, data_dir)["application_train"]


def _load_agency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = melt(
        _load_training_applications(spark, data_dir), EXT_SOURCE_COLUMNS, keep=[LABEL]
    )
    return scores.withColumnRenamed("column_name", "score_name")
