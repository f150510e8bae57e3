"""What training moves and keeps: examples are built in the partitions that they are fitted in."""

import threading
import time
from dataclasses import replace
from types import SimpleNamespace

import pytest

from creditloom.jobs import baseline, training_run
from creditloom.models import boosting, experiments
from creditloom.models.boosting import RISK_MODEL
from creditloom.models.vectors import (
    VECTOR_COL,
    get_training_partition_count,
    repartition_deterministically,
    vectorise,
)
from creditloom.operators import joins
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import Table
from tests.support import physical_plan, count_shuffled_rows

SINGLE_STUMP_MODEL = replace(RISK_MODEL, max_rounds=1, n_leaves=2)


@pytest.mark.parametrize(
    ("broadcast_limit", "n_shuffled"), [(0, 42_000), (12_000, 18_000)]
)
def test_rows_joined_in_their_partitions_are_in_the_fixed_order(
    spark, like_a_cluster, monkeypatch, broadcast_limit, n_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    rows = spark.range(12_000).selectExpr("id % 7 AS `a.b`", "id AS sk_id_curr")
    history = spark.range(0, 60_000, 2).selectExpr("id AS sk_id_curr", "-id AS debt")
    joined = joins.join_one_to_one(
        rows, {"h": history}, "sk_id_curr", get_training_partition_count(12_000)
    )
    assert (
        count_shuffled_rows(
            spark, repartition_deterministically(joined, 12_000).collect
        )
        == n_shuffled
    )

    plain = rows.join(history, "sk_id_curr", "left").select(
        "`a.b`", "sk_id_curr", "debt"
    )
    assert joined.columns == plain.columns
    got, wanted = (
        cut_lineage(repartition_deterministically(r, 12_000)).rdd.glom()
        for r in (joined, plain)
    )
    assert got.collect() == wanted.collect()


def test_neither_model_shuffles_or_caches_its_vectors(
    spark, small_dir, like_a_cluster, tmp_path, monkeypatch, capsys
):
    plans = []

    def record(rows):
        plans.append(physical_plan(rows, capsys))
        return cut_lineage(rows)

    monkeypatch.setattr("creditloom.models.vectors.ROWS_PER_PARTITION", 500)
    monkeypatch.setattr(
        type(spark.range(1)), "persist", lambda *_: pytest.fail("Cached them.")
    )
    for module in (experiments, training_run):
        monkeypatch.setattr(module, "cut_lineage", record)
    baseline.fit_baseline(
        spark, small_dir, str(tmp_path / "baseline"), SINGLE_STUMP_MODEL
    )
    run = training_run.TrainingRun(spark, str(tmp_path / "run"))
    run.start(SourceCatalog(spark, small_dir), SINGLE_STUMP_MODEL)
    run.build_features(SourceCatalog(spark, small_dir))
    run.fit_folds([1])

    steps = [step for plan in plans for step in plan.split("\n\n")]
    shuffles = [
        step for step in steps if step.partition("\n")[0].endswith(") Exchange")
    ]
    assert len(plans) == 2 and shuffles
    assert not any(VECTOR_COL in shuffle for shuffle in shuffles)


@pytest.mark.parametrize(("rows_per_core", "at_once"), [(10, 1), (4, 3)])
def test_large_fits_take_turns(
    spark, small_dir, tmp_path, monkeypatch, rows_per_core, at_once
):
    threads = set()

    def fit(*_):
        threads.add(threading.current_thread())
        time.sleep(0.3)
        return SimpleNamespace(best_round=1, holdout_auc=0.5)

    monkeypatch.setattr(boosting, "BINNED_ROWS_PER_CORE", 10)
    monkeypatch.setattr(experiments, "fit_on_holdout", fit)
    monkeypatch.setattr(training_run.TrainingRun, "_fit_fold", fit)
    rows = spark.range(rows_per_core * spark.sparkContext.defaultParallelism).toDF(
        "sk_id_curr"
    )
    vectors = vectorise(rows, ["income"], ["sk_id_curr"]).selectExpr(
        "*", "'train' AS split"
    )
    examples = Table(spark, str(tmp_path / "examples")).replace(vectors)
    run = training_run.TrainingRun(spark, str(tmp_path))
    run.start(SourceCatalog(spark, small_dir), SINGLE_STUMP_MODEL)
    for fit_all in (
        run.fit_folds,
        lambda: experiments.search_hyperparameters(examples, SINGLE_STUMP_MODEL),
        lambda: experiments.ablate_history(examples, SINGLE_STUMP_MODEL),
    ):
        threads.clear()
        fit_all()
        assert len(threads) == at_once
