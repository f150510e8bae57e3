"""Tests that splits are exactly stratified, randomised, and independent of partitioning and order."""

from collections import Counter

import pytest

from creditloom.operators.sampling import with_folds, with_holdout
from creditloom.plans import preparation
from tests.support import assert_same_rows, index_by_key


@pytest.fixture
def outcomes(spark):
    clients_df = spark.range(5_000_000_000, 5_000_002_003)
    return clients_df.selectExpr("id AS sk_id_curr", "int(id % 12 = 0) AS target")


def test_fold_sizes_differ_by_at_most_one_per_class(outcomes, like_a_cluster):
    rows = index_by_key(with_folds(outcomes), "sk_id_curr")
    assert len(rows) == 2003
    for label in (0, 1):
        fold_sizes = Counter(
            row["fold"] for row in rows.values() if row["target"] == label
        )
        assert fold_sizes.keys() == {1, 2, 3, 4, 5}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1

    folds_in_id_order = [
        rows[key]["fold"] for key in sorted(rows) if rows[key]["target"] == 0
    ]
    delta_counts = Counter(
        (b - a) % 5 for a, b in zip(folds_in_id_order, folds_in_id_order[1:])
    )
    assert max(delta_counts.values()) < 0.25 * len(folds_in_id_order)


def test_folds_depend_on_seed_but_not_partitioning(outcomes):
    repartitioned_df = outcomes.repartition(7).sortWithinPartitions("target")
    assert_same_rows(with_folds(repartitioned_df), with_folds(outcomes))
    assert with_folds(outcomes, seed=1).exceptAll(with_folds(outcomes)).count() > 1000


@pytest.mark.parametrize(
    ("n_rows", "n_held_out"), [(1, 0), (2, 0), (3, 1), (12, 2), (13, 3)]
)
def test_holdout_size_is_twenty_percent_rounded(spark, n_rows, n_held_out):
    df = spark.range(n_rows).selectExpr("id AS sk_id_curr", "1 AS target")
    assert with_holdout(df).filter("split = 'holdout'").count() == n_held_out


def test_each_row_includes_its_split_statistics(spark, messy_dir):
    rows = index_by_key(
        preparation.stratified_holdout(spark, messy_dir), "sk_id_curr"
    ).values()
    for split in ("train", "holdout"):
        split_rows = [row for row in rows if row["split"] == split]
        assert {row["split_rows"] for row in split_rows} == {len(split_rows)}
        default_rate = sum(row["target"] for row in split_rows) / len(split_rows)
        assert all(
            row["split_default_rate"] == pytest.approx(default_rate)
            for row in split_rows
        )
    assert len(
        index_by_key(preparation.stratified_kfold(spark, messy_dir), "sk_id_curr")
    ) == len(rows)
