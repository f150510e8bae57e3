"""Isotonic calibration of ranking scores to default probabilities."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from creditloom.operators.frames import aggregate_by
from creditloom.sources.schemas import LABEL
from creditloom.sources.scratch import cut_lineage


def calibrate(
    scored_df: DataFrame, score_expr: str, higher_is_riskier: bool = True
) -> DataFrame:
    """Fit an isotonic regression and return counts and ``default_probability`` per distinct score.

    Class weights make the models' raw probabilities far too high for loan pricing. This maps
    them, or any other score, to observed default rates without binning.

    MLlib pools each score range in a separate task and then merges the resulting steps. Each step
    has a distinct rate, so ``n`` applications produce fewer than about ``n ** (2/3)`` steps.
    """
    counts_df = cut_lineage(
        aggregate_by(
            scored_df.selectExpr(f"double({score_expr}) AS score", LABEL).filter(
                "score IS NOT NULL"
            ),
            ["score"],
            {
                "n_rows": "count(*)",
                "n_defaults": f"sum({LABEL})",
                "rate": f"avg({LABEL})",
            },
        )
    )
    model = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="n_rows",
        predictionCol="default_probability",
        isotonic=higher_is_riskier,
    ).fit(counts_df)
    return model.transform(counts_df).drop("rate")
