"""A small, interpretable logistic regression baseline for the boosted trees."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from creditloom.functions.sql import alias_expressions, as_double, literal
from creditloom.models.vectors import VECTOR_COL, vectorise
from creditloom.operators.frames import profile_columns, create_local_df
from creditloom.operators.sampling import balanced_weight_expr, class_sizes
from creditloom.sources.schemas import LABEL
from creditloom.sources.scratch import cut_lineage

BENCHMARK_FEATURES = (
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "age_years",
    "annuity_credit_ratio",
    "bureau_active_ratio",
    "inst_delay_trend",
)


def fit_logistic_regression(
    inputs_df: DataFrame,
    features: Sequence[str] = BENCHMARK_FEATURES,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit a class-balanced model on standardised features and return ``term`` and ``coefficient``.

    Missing values are imputed with the mean. The objective is mean log loss plus ``l2_penalty``
    times the sum of squared coefficients. If either class is absent, fitting is skipped and the
    coefficients are null.
    """
    train_df = cut_lineage(inputs_df.select(LABEL, *features))
    class_counts = class_sizes(train_df)
    terms = ["intercept", *features]
    coefficients = [None] * len(terms)
    if all(class_counts):
        column_exprs = {
            **_build_standardisation_exprs(train_df, features),
            "weight": balanced_weight_expr(*class_counts),
        }
        model = LogisticRegression(
            featuresCol=VECTOR_COL,
            labelCol=LABEL,
            weightCol="weight",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-10,
            maxIter=500,
        ).fit(
            vectorise(
                train_df.selectExpr(LABEL, *alias_expressions(column_exprs)),
                features,
                [LABEL, "weight"],
            )
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return create_local_df(
        inputs_df.sparkSession,
        zip(terms, coefficients),
        "term string, coefficient double",
    )


def _build_standardisation_exprs(
    df: DataFrame, features: Sequence[str]
) -> dict[str, str]:
    def build_stats_exprs(name: str) -> dict[str, str]:
        value_expr = as_double(name)
        stddev_expr = f"IF(min({value_expr}) < max({value_expr}), stddev_samp({value_expr}), NULL)"
        return {"mean": f"avg({value_expr})", "spread": stddev_expr}

    scaled_exprs = {}
    for stats in profile_columns(df, features, build_stats_exprs).collect():
        centred_expr = f"{as_double(stats.column_name)} - {literal(stats.mean)}"
        scaled_exprs[stats.column_name] = (
            f"coalesce(({centred_expr}) / {literal(stats.spread)}, 0D)"
        )
    return scaled_exprs
