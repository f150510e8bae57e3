"""Batch scoring of new applicants. Depends on training only through a completed run's artifacts."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from creditloom.features.assembly import build_scoring_inputs
from creditloom.functions.sql import alias_expressions, literal, quote_identifier
from creditloom.jobs.training_run import TrainingRun
from creditloom.models.bundle import RESULT_COLUMNS
from creditloom.models.importance import build_feature_catalog
from creditloom.models.reasons import compute_feature_contributions
from creditloom.models.vectors import MISSING_SENTINEL, VECTOR_COL, vectorise
from creditloom.operators.decisions import (
    APPROVE,
    PREVIEW_COLUMNS,
    PREVIEW_ROWS,
    decision_mix,
)
from creditloom.operators.ordering import top_n_per_key
from creditloom.parallel import run_concurrently
from creditloom.sources.catalog import AS_SENT, RECORD, open_batch
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import Table, write_report

N_REASONS = 3

_CSV_RESULT_COLUMNS = ("Probability", "Decision")


def score_applicants(
    spark: SparkSession, input_path: str, run_dir: str, output_dir: str
) -> DataFrame:
    """Score a batch of applicants and write the results, a preview and the decision distribution.

    The input is a CSV or Parquet file, or a directory containing ``application_test``. Row order is
    preserved, with part files ordered by name. Client keys may be null or duplicated. CSV input
    keeps its header and raw field values, with ``Probability`` and ``Decision`` appended; typed
    input gets ``probability``, ``threshold`` and ``decision``. A missing required column fails the
    entire batch. Returns the scored rows as written.
    """
    run = TrainingRun(spark, run_dir)
    bundle = run.load_bundle()
    batch = open_batch(spark, input_path)
    passthrough_columns = [RECORD, AS_SENT, *PREVIEW_COLUMNS]
    scored_df = cut_lineage(
        bundle.score(batch.rows, run.store.load(), [RECORD], passthrough_columns)
    )

    result_exprs = {
        name: name.lower()
        for name in (_CSV_RESULT_COLUMNS if batch.is_csv else RESULT_COLUMNS)
    }
    input_columns = scored_df.schema[AS_SENT].dataType.names
    input_exprs = {
        name: f"{AS_SENT}.{quote_identifier(name)}"
        for name in input_columns
        if name.lower() not in result_exprs.values()
    }
    sorted_df = scored_df.orderBy(RECORD)
    preview_df = sorted_df.limit(PREVIEW_ROWS).select(
        *PREVIEW_COLUMNS, "probability", "decision"
    )
    table = Table(spark, f"{output_dir}/scored", "csv")
    output_df, *_ = run_concurrently(
        spark,
        lambda: table.replace(
            sorted_df.selectExpr(*alias_expressions({**input_exprs, **result_exprs}))
        ),
        lambda: write_report(preview_df, f"{output_dir}/preview"),
        lambda: write_report(decision_mix(scored_df), f"{output_dir}/decision_mix"),
    )
    return output_df


def explain_decisions(
    spark: SparkSession,
    input_path: str,
    run_dir: str,
    output_dir: str,
    n_reasons: int = N_REASONS,
) -> DataFrame:
    """Write the top risk-increasing features for each applicant who is blocked or sent to review.

    ``contribution`` is the amount of the probability attributed to the feature. ``feature_value``
    is the model input: null if missing, or the encoded value for a categorical feature. An
    applicant with no positive contributions still gets one row, with a null reason. Each record is
    explained independently, regardless of its client key, and the output preserves input order.
    """
    run = TrainingRun(spark, run_dir)
    bundle = run.load_bundle()
    batch = open_batch(spark, input_path)
    inputs_df = build_scoring_inputs(
        batch.rows.drop(AS_SENT), bundle.vocabulary, run.store.load(), [RECORD]
    )
    scored_df = bundle.predict(
        vectorise(inputs_df, bundle.features, [RECORD, CLIENT_KEY])
    )
    adverse_df = scored_df.filter(f"decision <> '{APPROVE}'")
    adverse_df = cut_lineage(
        adverse_df.selectExpr("*", "monotonically_increasing_id() AS row_no")
    )

    contributions_df = compute_feature_contributions(
        bundle, run.tree_nodes(), adverse_df, ["row_no"]
    )
    order_by = "contribution DESC, feature_index"
    reasons_df = top_n_per_key(
        contributions_df.filter("contribution > 0"),
        ["row_no"],
        order_by,
        n_reasons,
        "reason_rank",
    ).join(build_feature_catalog(spark, bundle.features), "feature_index")
    explanations_df = (
        adverse_df.withColumn("seen", vector_to_array(VECTOR_COL))
        .join(reasons_df.hint("merge"), "row_no", "left")
        .selectExpr(
            *(
                RECORD,
                CLIENT_KEY,
                "probability",
                "decision",
                "reason_rank",
                "feature",
                "source",
            ),
            f"nullif(get(seen, feature_index), {literal(MISSING_SENTINEL)}) AS feature_value",
            "contribution",
        )
    )
    sorted_df = explanations_df.orderBy(RECORD, "reason_rank").drop(RECORD)
    return Table(spark, f"{output_dir}/reasons", "csv").replace(sorted_df)
