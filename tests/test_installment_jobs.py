"""Tests for the installment feature export, incremental refresh and downstream baseline model."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from creditloom.errors import InputError, ArtifactNotFoundError
from creditloom.features.installments import installment_features
from creditloom.jobs import installments
from creditloom.jobs.baseline import BaselineRun, fit_baseline
from creditloom.models.vectors import VECTOR_COL, get_categorical_cardinalities
from creditloom.operators import joins
from creditloom.plans.modelling import SHORT_BASELINE
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.tables import Table
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    index_by_key,
    day,
    read_table,
    collect_records,
    make_source_df,
    write_tables,
)


@pytest.fixture(scope="module")
def baseline(spark, messy_dir, tmp_path_factory):
    return fit_baseline(
        spark, messy_dir, str(tmp_path_factory.mktemp("baseline")), SHORT_BASELINE
    )


def test_exported_features_are_reused_downstream(spark, messy_dir, tmp_path):
    input_tables = {name: read_table(messy_dir, name) for name in ["application_train"]}
    input_dir = write_tables(tmp_path / "in", **input_tables)
    output_dir = tmp_path / "out"
    with pytest.raises(InputError, match="installments_payments is missing"):
        installments.export_installment_features(spark, input_dir, str(output_dir))

    payments = read_table(messy_dir, "installments_payments")
    write_tables(tmp_path / "in", installments_payments=payments)
    joined_dfs = installments.export_installment_features(
        spark, input_dir, str(output_dir)
    )
    output_dfs = {
        path.name: Table(spark, str(path)).read() for path in output_dir.iterdir()
    }
    assert output_dfs.keys() == {
        "installment_features",
        "train_with_installments",
        "coverage",
    }
    assert_same_rows(output_dfs["train_with_installments"], joined_dfs["train"])

    empty_catalog = SourceCatalog(spark, str(tmp_path / "nothing"))
    assert_same_rows(
        installments.load_or_compute_features(empty_catalog, str(output_dir)),
        installments.load_or_compute_features(SourceCatalog(spark, input_dir)),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_incremental_refresh_upserts_changes_and_is_idempotent(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    payments_df = make_source_df(
        spark,
        "installments_payments",
        "row_seq sk_id_curr sk_id_prev num_instalment_number amt_instalment amt_payment loaded_at",
        *[(5, 1, 10, 1, 100, 100, day(1)), (6, 2, 20, 1, 100, 60, day(1))],
        (7, 3, 30, 1, 50, 0, day(8)),
        *[(1, 2, 20, 1, 90, 30, day(15)), (8, 4, 40, 1, 70, 70, day(15))],
        (9, 1, 10, None, 1, 1, day(22)),
    )
    table = installments.IncrementalInstallmentFeatures(spark, str(tmp_path))
    table.refresh(payments_df.filter("row_seq IN (5, 6)"))
    for _ in range(2):
        table.refresh(payments_df)
        refreshed = table.read().toArrow()
        changes = {
            key: row["change_type"]
            for key, row in index_by_key(refreshed, "sk_id_curr").items()
        }
        assert changes == {1: "kept", 2: "updated", 3: "kept", 4: "inserted"}
    assert_same_rows(
        refreshed.drop_columns("change_type"), installment_features(payments_df)
    )
    latest_increment_df = spark.read.parquet(str(max(tmp_path.glob("*/0*"))))
    assert {row.sk_id_curr for row in latest_increment_df.collect()} == {2, 4}


def test_baseline_is_evaluated_on_holdout_only(baseline):
    rows = index_by_key(baseline.evaluate(), "sk_id_curr").values()
    holdout = [row for row in rows if row["split"] == "holdout"]
    assert all(
        (row["probability"] is None) == (row["split"] == "train") for row in rows
    )
    assert len(holdout) == round(len(rows) / 5)

    labels, scores = (
        np.array([row[name] for row in holdout]) for name in ("target", "probability")
    )
    average_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    assert (
        holdout[0]["roc_auc"]
        == approx(brute_force_auc(holdout))
        == approx(baseline.fit.holdout_auc)
    )
    assert holdout[0]["average_precision"] == approx(average_precision)
    assert holdout[0]["roc_auc"] > 0.55


def test_baseline_marks_categorical_features_as_nominal(baseline):
    ml_attrs = baseline.examples.schema[VECTOR_COL].metadata["ml_attr"]
    assert (ml_attrs["num_attrs"], len(ml_attrs["attrs"]["nominal"])) == (173, 16)


def test_high_cardinality_feature_remains_nominal(spark, medium_dir, tmp_path):
    applications = read_table(medium_dir, "application_train")
    # Synthetic employer names, with a cardinality above half the row count.
    employers = [[f"Employer {index % 1100}" for index in range(len(applications))]]
    applications = applications.drop_columns("organization_type").append_column(
        "organization_type", employers
    )
    payments = read_table(medium_dir, "installments_payments")
    data_dir = write_tables(
        tmp_path, application_train=applications, installments_payments=payments
    )
    fitted = fit_baseline(
        spark, data_dir, data_dir, replace(SHORT_BASELINE, max_rounds=1)
    )
    cardinalities = get_categorical_cardinalities(fitted.examples)
    assert (len(cardinalities), cardinalities["organization_type"]) == (16, 1101)
    with pytest.raises(ArtifactNotFoundError, match="no finished baseline run"):
        BaselineRun(spark, data_dir).report()


def test_learning_curve_ends_at_stopping_round(baseline):
    curve = collect_records(baseline.learning_curve())
    (best,) = (row for row in curve if row["is_best"])
    assert best == max(curve, key=lambda row: row["holdout_auc"])
    last_round = min(best["round_no"] + best["patience"], best["max_rounds"])
    assert [row["round_no"] for row in curve] == list(range(1, last_round + 1))
    assert curve[-1]["train_auc"] > curve[0]["train_auc"]


def test_feature_importances_are_written_in_descending_order(spark, baseline):
    ranking = collect_records(baseline.rank_features())
    saved_rows = collect_records(
        Table(spark, f"{baseline.output_dir}/feature_importance").read()
    )
    assert saved_rows == sorted(
        saved_rows, key=lambda row: (-row["importance"], row["feature"])
    )
    assert [row["feature"] for row in saved_rows] == [row["feature"] for row in ranking]
    assert [row["in_top_15"] for row in ranking] == [True] * 15 + [False] * 158
    top_features_df = Table(spark, f"{baseline.output_dir}/top_features").read()
    assert collect_records(top_features_df.drop("importance_rank")) == saved_rows[:15]
