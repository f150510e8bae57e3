"""Tests for early stopping and for model ranking quality on more than 10,000 applications."""

from creditloom.jobs.baseline import fit_baseline
from creditloom.plans import modelling


def test_early_stopping_ends_learning_curve(spark, medium_dir):
    curve = modelling.early_stopping_curve(spark, medium_dir).collect()
    (best,) = (point for point in curve if point.is_best)
    assert len(curve) == best.round_no + best.patience < best.max_rounds


def test_all_search_candidates_stop_before_max_rounds(spark, medium_dir):
    settings = modelling.IMPATIENT_RISK_MODEL
    candidates = modelling.hyperparameter_search(spark, medium_dir).collect()
    assert [row[1:3] for row in candidates] == [
        (0.03, 31),
        (0.03, 63),
        (0.05, 31),
        (0.05, 63),
    ]
    assert all(
        row.best_round + settings.patience < settings.max_rounds for row in candidates
    )


def test_baseline_exceeds_min_auc_with_external_score_in_top_features(
    spark, large_dir, tmp_path
):
    baseline = fit_baseline(spark, large_dir, str(tmp_path), modelling.SHORT_BASELINE)
    assert baseline.examples.count() > 10_000
    assert baseline.evaluate().first().roc_auc > 0.67
    top_features = baseline.rank_features().filter("importance_rank <= 5").collect()
    assert any(row.feature.startswith("ext_source_") for row in top_features)


def test_all_candidates_and_feature_sets_exceed_min_auc(spark, large_dir):
    candidates_df = modelling.hyperparameter_search(
        spark, large_dir, modelling.SHORT_RISK_MODEL
    )
    feature_sets = modelling.history_source_ablation(spark, large_dir).collect()
    assert [row.n_features for row in feature_sets] == [
        140,
        155,
        152,
        152,
        171,
        156,
        162,
        248,
    ]
    assert all(
        row.holdout_auc > 0.67 for row in [*candidates_df.collect(), *feature_sets]
    )
