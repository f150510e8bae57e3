"""Audit and compare completed runs using their saved out-of-sample predictions."""

import math

from pyspark.sql import DataFrame

from creditloom.features.application import clean_applications
from creditloom.functions.sql import alias_expressions, inline_rows, literal
from creditloom.jobs.baseline import BaselineRun
from creditloom.jobs.training_run import TrainingRun
from creditloom.operators.costs import cost_curve, select_min_loss
from creditloom.operators.decisions import APPROVE, BLOCK, REVIEW, decision
from creditloom.operators.encoding import NULL_CATEGORY
from creditloom.operators.frames import aggregate_by
from creditloom.operators.metrics import roc_auc
from creditloom.parallel import map_concurrently
from creditloom.sources.schemas import CLIENT_KEY, LABEL
from creditloom.sources.scratch import cut_lineage

_SEGMENTS = {
    "all": "'all'",
    "gender": "code_gender",
    "age": "string(floor(age_years / 10) * 10)",
    "outside_history": "IF(is_listed, 'yes', 'no')",
}


def audit_fairness(
    run: TrainingRun, applications_df: DataFrame, bureau_df: DataFrame
) -> DataFrame:
    """Report decision counts, errors and AUC by gender, 10-year age band and bureau history."""
    demographics_df = clean_applications(applications_df).select(
        CLIENT_KEY, "code_gender", "age_years"
    )
    bureau_clients_df = (
        bureau_df.select(CLIENT_KEY)
        .distinct()
        .selectExpr(CLIENT_KEY, "true AS is_listed")
    )
    segments_expr = inline_rows(
        {
            "dimension": literal(name),
            "segment": f"coalesce({expr}, {literal(NULL_CATEGORY)})",
        }
        for name, expr in _SEGMENTS.items()
    )
    decision_expr = f"{decision('probability', run.threshold)} AS decision"
    joined_df = cut_lineage(
        run.out_of_fold.join(demographics_df, CLIENT_KEY).join(
            bureau_clients_df, CLIENT_KEY, "left"
        )
    )
    segmented_df = joined_df.selectExpr(
        segments_expr, LABEL, "probability", decision_expr
    )
    group_keys = ["dimension", "segment"]
    count_exprs = {
        "n_rows": "count(*)",
        "n_defaults": f"count_if({LABEL} = 1)",
        "n_approved": f"count_if(decision = '{APPROVE}')",
        "n_reviewed": f"count_if(decision = '{REVIEW}')",
        "n_blocked": f"count_if(decision = '{BLOCK}')",
        "defaults_approved": f"count_if(decision = '{APPROVE}' AND {LABEL} = 1)",
        "repaid_blocked": f"count_if(decision = '{BLOCK}' AND {LABEL} = 0)",
    }
    auc_df = roc_auc(segmented_df, "probability", group_keys).select(*group_keys, "auc")
    return aggregate_by(segmented_df, group_keys, count_exprs).join(auc_df, group_keys)


def compare_models(run: TrainingRun, baseline: BaselineRun) -> DataFrame:
    """Return both models' probabilities per application, with metrics on the baseline's holdout.

    Each model uses its own minimum-loss threshold. The lower monetary loss wins; ties go to the baseline.
    """
    main_df = run.out_of_fold.withColumnRenamed("probability", "main_probability")
    baseline_df = baseline.read("scored").selectExpr(
        CLIENT_KEY, "probability AS baseline_probability"
    )
    joined_df = cut_lineage(main_df.join(baseline_df, CLIENT_KEY, "left"))
    holdout_df = joined_df.filter("baseline_probability IS NOT NULL")
    models = ("main", "baseline")

    def compute_auc(model: str) -> float | None:
        return roc_auc(holdout_df, f"{model}_probability").first().auc

    def compute_min_loss(model: str) -> float | None:
        curve_df = cost_curve(holdout_df, f"{model}_probability", run.costs)
        return select_min_loss(curve_df).first().prejuizo_total

    aucs = map_concurrently(run.spark, compute_auc, models)
    losses = map_concurrently(run.spark, compute_min_loss, models)
    # Treat near-equal losses as a tie, since floating-point sums depend on summation order.
    if None not in losses.values() and math.isclose(*losses.values(), rel_tol=1e-12):
        losses["main"] = losses["baseline"]
    metric_exprs = {
        f"{model}_{metric}": f"double({literal(values_by_model[model])})"
        for metric, values_by_model in (("auc", aucs), ("loss", losses))
        for model in models
    }
    return joined_df.selectExpr(
        CLIENT_KEY,
        LABEL,
        "main_probability",
        "baseline_probability",
        *alias_expressions(metric_exprs),
    ).selectExpr("*", "IF(main_loss < baseline_loss, 'main', 'baseline') AS winner")
