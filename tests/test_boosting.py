"""Tests for early stopping, feature vectors and the logistic benchmark, using a known signal."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from creditloom.errors import InputError
from creditloom.models import boosting, experiments, importance
from creditloom.models.boosting import (
    BoostingSettings,
    auc_by_round,
    fit_boosted_trees,
    find_early_stopping_rounds,
    with_probability,
)
from creditloom.models.logistic import BENCHMARK_FEATURES, fit_logistic_regression
from creditloom.models.vectors import MISSING_SENTINEL, VECTOR_COL, vectorise
from creditloom.operators.frames import create_local_df
from creditloom.operators.metrics import roc_auc
from creditloom.plans.portfolio import logistic_benchmark
from creditloom.plans.preparation_sql import NAMED_FEATURES
from tests.support import (
    brute_force_auc,
    index_by_key,
    pairwise_concordance,
    collect_records,
    run_sql,
)

SETTINGS = BoostingSettings(
    max_rounds=6, patience=6, learning_rate=0.3, n_leaves=4, min_leaf_rows=10, n_bins=16
)
FEATURES = ["income", "inst_delay", "employer", "constant", "absent"]


@pytest.fixture(scope="module")
def inputs(spark):
    """Build rows where high delay, null income and odd employer codes raise the default risk."""
    rng = np.random.default_rng(2)
    delay = rng.normal(size=1500)
    employer = rng.integers(0, 6, 1500)
    is_income_missing = rng.random(1500) < 0.2
    margin = 1.5 * delay + 2 * is_income_missing + 2 * (employer % 2) - 4
    labels = rng.random(1500) < 1 / (1 + np.exp(-margin))
    income = np.where(is_income_missing, None, rng.normal(size=1500))
    columns = (labels.astype(int), income, delay, employer)
    rows = (
        (key, *row, 0.1, None)
        for key, row in enumerate(zip(*(c.tolist() for c in columns)))
    )
    features_ddl = ", ".join(f"{name} double" for name in FEATURES)
    return create_local_df(
        spark, rows, f"sk_id_curr bigint, target int, {features_ddl}"
    )


@pytest.fixture(scope="module")
def examples(inputs):
    return experiments.build_holdout_examples(inputs, inputs, unordered={"employer": 6})


@pytest.fixture(scope="module")
def fit(examples):
    return experiments.fit_on_holdout(examples, SETTINGS)


@pytest.fixture
def budgets(monkeypatch):
    """Record the maxIter of each GBTClassifier.fit call, keyed by learning rate."""
    max_iters_by_rate = {}
    original_fit = boosting.GBTClassifier.fit

    def spy_fit(classifier, df):
        max_iters_by_rate.setdefault(classifier.getStepSize(), []).append(
            classifier.getMaxIter()
        )
        return original_fit(classifier, df)

    monkeypatch.setattr(boosting.GBTClassifier, "fit", spy_fit)
    return max_iters_by_rate


@pytest.mark.parametrize(
    ("aucs", "best_and_last"),
    [
        ([0.6, 0.7, 0.8], (3, 3)),
        ([0.6, 0.6, 0.6, 0.9], (1, 3)),
        ([0.6, 0.5, 0.7, 0.7, 0.6, 0.9], (3, 5)),
        ([None, None, None, None], (1, 3)),
    ],
)
def test_early_stopping_respects_patience(aucs, best_and_last):
    assert find_early_stopping_rounds(aucs, patience=2) == best_and_last


def test_vectorise_preserves_feature_order_and_fills_missing_values(spark):
    df = create_local_df(
        spark, [(float("nan"), 2, None, "x")], "a double, b int, c int, d string"
    )
    vector = vectorise(df, ["b", "gone", "a", "c"], [], unordered={"c": 4}).first()[
        VECTOR_COL
    ]
    assert vector.tolist() == [2, MISSING_SENTINEL, MISSING_SENTINEL, 4]


def test_auc_by_round_uses_cumulative_tree_predictions(examples, fit):
    holdout_df = examples.where(experiments.HOLDOUT)
    labels = [row.target for row in holdout_df.orderBy("sk_id_curr").collect()]
    margins, expected = np.zeros(len(labels)), []
    for tree, weight in zip(fit.grown.trees, fit.grown.treeWeights):
        predictions_df = (
            tree.setFeaturesCol(VECTOR_COL).transform(holdout_df).orderBy("sk_id_curr")
        )
        margins += weight * np.array(
            [row.prediction for row in predictions_df.collect()]
        )
        expected.append(pairwise_concordance(labels, margins).mean())
    assert auc_by_round(fit.grown, holdout_df) == approx(expected)
    assert auc_by_round(fit.grown, holdout_df, range(2, 5)) == approx(expected[2:5])
    assert fit.holdout_aucs == approx(expected)
    assert fit.holdout_auc > 0.8


def test_auc_by_round_does_not_checkpoint_margins(examples, fit, monkeypatch):
    monkeypatch.setattr(
        type(examples), "checkpoint", lambda _: pytest.fail("Saved the margins.")
    )
    assert (
        auc_by_round(fit.grown, examples.where(experiments.HOLDOUT)) == fit.holdout_aucs
    )


@pytest.mark.parametrize("band_width", [boosting.MARGIN_BAND, 0.5, 100.0])
def test_roc_auc_is_exact_for_any_band_width(inputs, like_a_cluster, band_width):
    scored_df = inputs.selectExpr("target", "round(inst_delay, 1) AS probability")
    auc = roc_auc(scored_df, "probability", band_width=band_width).first().auc
    assert auc == brute_force_auc(collect_records(scored_df))


def test_model_is_truncated_to_best_round(examples):
    overfit_settings = replace(
        SETTINGS, max_rounds=40, patience=2, learning_rate=1.0, n_leaves=32
    )
    fit = experiments.fit_on_holdout(examples, overfit_settings)
    assert fit.model.getNumTrees == fit.best_round == len(fit.holdout_aucs) - 2
    assert fit.grown.getNumTrees < 40
    scored_df = with_probability(
        fit.model, examples.where(experiments.HOLDOUT), "probability"
    )
    assert brute_force_auc(collect_records(scored_df.drop(VECTOR_COL))) == approx(
        max(fit.holdout_aucs)
    )


def test_round_budget_increases_while_auc_improves(examples):
    settings = replace(
        SETTINGS, max_rounds=5, patience=1, n_leaves=8, column_sample=1.0
    )
    fit = fit_boosted_trees(examples, examples, settings)
    assert (fit.best_round, len(fit.holdout_aucs)) == (5, 5)


def test_no_round_is_evaluated_twice_or_after_stopping_block(examples, monkeypatch):
    evaluated_rounds = []

    def fake_auc_by_round(model, df, rounds):
        evaluated_rounds.extend(rounds)
        return [min(round_no, 9) / 10 for round_no in rounds]

    monkeypatch.setattr(boosting, "MIN_BLOCK_ROUNDS", 3)
    monkeypatch.setattr(boosting, "auc_by_round", fake_auc_by_round)
    settings = replace(SETTINGS, max_rounds=18, patience=2, n_leaves=2)
    for expected_rounds, n_trained, n_evaluated in ((None, 18, 14), (12, 15, 12)):
        evaluated_rounds.clear()
        fit = fit_boosted_trees(examples, examples, settings, expected_rounds)
        assert (fit.best_round, len(fit.holdout_aucs), fit.grown.getNumTrees) == (
            10,
            12,
            n_trained,
        )
        assert evaluated_rounds == list(range(n_evaluated))


@pytest.mark.parametrize(
    ("stalled_round", "wanted_budgets"), [(7, [8, 12]), (2, [8, 24]), (None, [8, 24])]
)
def test_round_budget_increases_less_when_auc_plateaus(
    examples, budgets, monkeypatch, stalled_round, wanted_budgets
):
    def fake_auc_by_round(model, df, rounds):
        return [0.0 if n + 1 == stalled_round else min(n + 1, 9) / 10 for n in rounds]

    monkeypatch.setattr(boosting, "auc_by_round", fake_auc_by_round)
    settings = replace(SETTINGS, max_rounds=100, patience=2, n_leaves=2)
    fit = fit_boosted_trees(examples, examples, settings)
    assert (fit.best_round, len(fit.holdout_aucs)) == (9, 11)
    assert budgets == {settings.learning_rate: wanted_budgets}


def test_increasing_max_rounds_preserves_earlier_rounds(examples):
    settings = replace(SETTINGS, row_sample=0.7, column_sample=0.5)
    short_fit, long_fit = (
        experiments.fit_on_holdout(examples, replace(settings, max_rounds=n))
        for n in (3, 5)
    )
    assert short_fit.holdout_aucs == long_fit.holdout_aucs[:3]


def test_more_categories_than_rows_raises_error_with_column_name(examples):
    with pytest.raises(InputError, match="categories of employer"):
        fit_boosted_trees(examples.limit(6), examples, SETTINGS)


def test_model_is_independent_of_partitioning_and_row_order(
    inputs, examples, like_a_cluster
):
    shuffled_df = inputs.repartition(5).sortWithinPartitions("income")
    shuffled_examples = experiments.build_holdout_examples(
        shuffled_df, shuffled_df, unordered={"employer": 6}
    )
    settings = replace(SETTINGS, max_rounds=2, row_sample=0.5)
    original_fit, shuffled_fit = (
        experiments.fit_on_holdout(df, settings) for df in (examples, shuffled_examples)
    )
    assert original_fit.holdout_aucs == shuffled_fit.holdout_aucs


def test_empty_training_set_raises_input_error(examples):
    with pytest.raises(InputError):
        fit_boosted_trees(examples.where("false"), examples, SETTINGS)


def test_feature_importances_from_saved_trees_match_model(spark, fit, tmp_path):
    fit.model.save(str(tmp_path / "model"))
    nodes_df = importance.tree_nodes(spark, str(tmp_path / "model"))
    splits = index_by_key(importance.rank_by_split_count(nodes_df, FEATURES), "feature")
    gains = index_by_key(importance.rank_by_gain(nodes_df, FEATURES), "feature")
    for index, name in enumerate(FEATURES):
        assert splits[name]["importance"] == fit.model.toDebugString.count(
            f"If (feature {index} "
        )
        gain_share = gains[name]["importance"] / gains[name]["total"]
        assert gain_share == approx(fit.model.featureImportances[index])
    assert [gains[name]["importance_rank"] for name in ("absent", "constant")] == [4, 5]
    assert gains["income"]["importance"] > gains["absent"]["importance"] == 0


def test_hyperparameter_search_flags_one_best_candidate(examples):
    results_df = experiments.search_hyperparameters(examples, SETTINGS, (0.3,), (2, 8))
    stump_result, tree_result = collect_records(results_df)
    assert (
        stump_result["candidate"],
        stump_result["n_leaves"],
        stump_result["is_best"],
    ) == (1, 2, False)
    assert (
        tree_result["is_best"]
        and tree_result["holdout_auc"] > stump_result["holdout_auc"]
    )


def test_search_fits_lower_learning_rate_once_and_matches_standalone_fit(
    examples, budgets
):
    settings = replace(SETTINGS, max_rounds=100, patience=1)
    results = collect_records(
        experiments.search_hyperparameters(examples, settings, (0.2, 0.3), (4,))
    )
    assert len(budgets.pop(0.2)) == 1
    for row, rate in zip(results, (0.2, 0.3), strict=True):
        standalone_fit = experiments.fit_on_holdout(
            examples, replace(settings, learning_rate=rate)
        )
        assert row["learning_rate"] == rate
        assert (row["best_round"], row["holdout_auc"]) == (
            standalone_fit.best_round,
            standalone_fit.holdout_auc,
        )
    assert len(budgets[0.2]) > 1


def test_ablation_attributes_auc_gain_to_predictive_history_source(examples):
    settings = replace(SETTINGS, max_rounds=2, column_sample=1.0)
    report = index_by_key(experiments.ablate_history(examples, settings), "feature_set")
    assert [report[name]["n_features"] for name in ("application", "inst", "cc")] == [
        4,
        5,
        4,
    ]
    assert report["inst"]["auc_gain"] == report["all"]["auc_gain"] > 0.05
    assert report["application"]["auc_gain"] == report["cc"]["auc_gain"] == 0
    assert {row["n_holdout"] for row in report.values()} == {300}


def fit_reference_logistic(
    table: pa.Table, features: Sequence[str]
) -> dict[str, float]:
    """Fit a class-balanced, L2-regularised logistic regression using Newton's method."""
    values = table.select(list(features)).to_pandas()
    y = table["target"].to_numpy()
    scaled = (
        (values - values.mean()) / values.std().where(values.nunique() > 1)
    ).fillna(0)
    x = np.column_stack([np.ones(len(y)), scaled])
    weights = 0.5 / np.where(y == 1, y.sum(), len(y) - y.sum())
    ridge = np.diag([0] + [0.01] * len(features))
    coefficients = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * weights * p * (1 - p)) @ x + ridge
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + ridge @ coefficients
        )
    return dict(zip(["intercept", *features], coefficients))


def test_logistic_coefficients_match_regularised_reference(inputs):
    coefficients = dict(fit_logistic_regression(inputs, FEATURES).collect())
    assert coefficients == approx(
        fit_reference_logistic(inputs.toArrow(), FEATURES), abs=2e-5
    )
    single_class_df = fit_logistic_regression(inputs.where("target = 0"), FEATURES)
    assert {row.coefficient for row in single_class_df.collect()} == {None}


def test_logistic_benchmark_matches_reference_on_pipeline_features(spark, messy_dir):
    table = run_sql(messy_dir, f"{NAMED_FEATURES} WHERE dataset = 'train'")
    coefficients = dict(logistic_benchmark(spark, messy_dir).collect())
    assert coefficients == approx(
        fit_reference_logistic(table, BENCHMARK_FEATURES), abs=2e-5
    )
