"""Tests that jobs return the same rows when executors are lost mid-run."""

import time

import pytest

from creditloom.plans import evaluation, history, preparation
from tests.losses import run_with_executor_loss

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_simulated_executor_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_run(batches):
        task_runs.add(1)
        return batches

    shuffled_df = (
        spark.range(100, numPartitions=2)
        .mapInArrow(count_task_run, "id bigint")
        .repartition(2)
    )

    def collect_twice() -> int:
        shuffled_df.collect()
        spark.range(1).collect()
        time.sleep(0.5)
        return len(shuffled_df.collect())

    assert run_with_executor_loss(spark, collect_twice, every=1) == 100
    assert task_runs.value > 2


@pytest.mark.parametrize(
    "query",
    [preparation.stratified_kfold, evaluation.roc_pr_curve, history.delinquency_spells],
)
def test_ranks_and_running_totals_are_unchanged_by_executor_loss(
    spark, small_dir, query
):
    def collect_sorted_rows() -> list[str]:
        return sorted(map(repr, query(spark, small_dir).collect()))

    assert (
        run_with_executor_loss(spark, collect_sorted_rows)
        == collect_sorted_rows()
        != []
    )
