"""Tests for ranking metrics and calibration against brute-force reference implementations."""

import numpy as np
import pytest
from pytest import approx

from creditloom.operators import metrics
from creditloom.operators.calibration import calibrate
from creditloom.operators.frames import create_local_df
from creditloom.plans import evaluation
from tests.support import (
    index_by_key,
    pairwise_concordance,
    read_table,
    collect_records,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCORED_SCHEMA = "target int, risk double"


@pytest.fixture(scope="module")
def sample():
    """Generate binary labels and risk scores, rounding the scores to produce many ties."""
    rng = np.random.default_rng(11)
    labels = (rng.random(900) < 0.15).astype(int)
    return labels, np.round(rng.normal(labels, 1.2), 1)


@pytest.fixture
def scored(spark, sample):
    rows = [*zip(*(column.tolist() for column in sample)), (1, None), (0, None)]
    return create_local_df(spark, rows, SCORED_SCHEMA)


def test_ranking_metrics_match_hand_computed_values(spark):
    df = create_local_df(spark, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], SCORED_SCHEMA)
    result = metrics.ranking_metrics(df, "risk").first()
    assert (result.auc, result.average_precision) == approx((0.875, 5 / 6))


def test_auc_and_average_precision_match_their_definitions(scored, sample):
    labels, scores = sample
    result = metrics.ranking_metrics(scored, "risk").first()
    assert result.n_rows == len(labels)
    assert result.auc == approx(pairwise_concordance(labels, scores).mean(), rel=1e-12)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    assert result.average_precision == approx(np.mean(precisions), rel=1e-12)


def test_auc_interval_matches_delong(scored, sample):
    concordance = pairwise_concordance(*sample)
    std_error = np.sqrt(
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )
    interval = metrics.auc_interval(scored, "risk").first()
    assert tuple(interval) == approx(
        (
            concordance.mean(),
            std_error,
            concordance.mean() - 1.96 * std_error,
            concordance.mean() + 1.96 * std_error,
        )
    )
    assert metrics.auc_interval(scored.repartition(3), "risk").first() == interval


def test_auc_is_null_for_single_class(spark):
    df = create_local_df(spark, [(0, 0.1), (0, 0.7)], SCORED_SCHEMA)
    assert tuple(metrics.roc_auc(df, "risk").first()) == (0, 2, None)
    assert tuple(metrics.auc_interval(df, "risk").first()) == (None,) * 4


def test_auc_interval_upper_bound_is_clipped_to_one(spark):
    df = create_local_df(spark, [(0, 0.1), (0, 0.2), (0, 0.6), (1, 0.5)], SCORED_SCHEMA)
    assert metrics.auc_interval(df, "risk").first().ci_high == 1


def test_empty_input_returns_null_auc_for_each_external_score(spark, empty_dir):
    intervals = index_by_key(
        evaluation.auc_confidence_interval(spark, empty_dir), "score_name"
    )
    assert [row["auc"] for row in intervals.values()] == [None] * 3


def test_approximate_auc_is_within_tolerance_for_every_column(spark, messy_dir):
    applications_pdf = read_table(messy_dir, "application_train").to_pandas()
    estimates = index_by_key(
        evaluation.approx_feature_auc(spark, messy_dir), "column_name"
    )
    assert len(estimates) == 104
    for name, row in estimates.items():
        non_null_pdf = applications_pdf[applications_pdf[name].notna()]
        concordance = pairwise_concordance(non_null_pdf["target"], non_null_pdf[name])
        assert (row["n_defaults"], row["n_repaid"]) == concordance.shape
        assert row["auc_estimate"] == approx(concordance.mean(), abs=0.003)


def test_approximate_auc_is_within_tolerance_on_large_input_with_outliers(spark):
    df = spark.range(0, 200_000, numPartitions=6).selectExpr(
        "int(id % 12 = 0) AS target",
        "IF(id % 3 = 1, 0, exp(20 * (pmod(hash(id), 9973) / 9973 + target / 5))) AS risk",
        "'all' AS name",
    )
    estimate = metrics.approximate_auc(df, "risk", ["name"]).first().auc_estimate
    assert estimate == approx(metrics.roc_auc(df, "risk").first().auc, abs=0.003)


@pytest.mark.parametrize("direction", [1, -1])
def test_calibration_matches_isotonic_regression(scored, sample, direction):
    calibrated = collect_records(
        calibrate(scored, f"{direction} * risk", higher_is_riskier=direction > 0)
    )
    calibrated.sort(key=lambda row: direction * row["score"])
    assert len(calibrated) == len(np.unique(sample[1]))
    cum_rows, cum_defaults = (
        np.cumsum([0] + [row[name] for row in calibrated])
        for name in ("n_rows", "n_defaults")
    )
    for index, row in enumerate(calibrated):
        expected = max(
            min(
                (cum_defaults[end] - cum_defaults[start])
                / (cum_rows[end] - cum_rows[start])
                for end in range(index + 1, len(cum_rows))
            )
            for start in range(index + 1)
        )
        assert row["default_probability"] == approx(expected, abs=1e-12)


def test_calibration_returns_no_rows_for_empty_input(spark, empty_dir):
    assert evaluation.score_calibration(spark, empty_dir).collect() == []
