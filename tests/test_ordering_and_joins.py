"""Tests for running totals and joins under the query plans used for large inputs."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from creditloom.errors import GrainError
from creditloom.features.bureau import build_status_history
from creditloom.operators import joins, ordering
from creditloom.operators.frames import create_local_df
from creditloom.operators.integrity import grain_report, require_grain
from creditloom.operators.joins import join_one_to_one, look_up
from creditloom.operators.ordering import with_running_totals
from tests.support import assert_same_rows, index_by_key, physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_largest_partition_share(df) -> float:
    by_partition = df.selectExpr(
        "spark_partition_id() AS part", "hash(*) AS all"
    ).groupBy("part")
    counts = [row[1] for row in by_partition.agg({"*": "count"}).collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("n_partitions", [1, 8])
def test_running_totals_span_blocks_and_partitions(
    spark, monkeypatch, configure, n_partitions
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    configure("spark.sql.shuffle.partitions", str(n_partitions))
    rng = np.random.default_rng(3)
    values = [None, *map(float, rng.permutation(500) - 250)]
    rows = [("large", value, int(rng.integers(0, 9))) for value in values] + [
        ("small", 0.0, 4)
    ]
    counts_df = create_local_df(spark, rows, "name string, value double, n bigint")
    totals_df = with_running_totals(counts_df, ["name"], "value", ["n"])

    def sort_key(value):
        return -np.inf if value is None else value

    for (name, value), row in index_by_key(totals_df, "name", "value").items():
        group_counts = [(sort_key(v), n) for group, v, n in rows if group == name]
        assert row["n_before"] == sum(n for v, n in group_counts if v < sort_key(value))
        assert row["n_total"] == sum(n for _, n in group_counts)
    assert totals_df.count() == len(rows)
    assert get_largest_partition_share(totals_df) < 2 / n_partitions


def test_running_totals_do_not_broadcast_exploded_counts(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    counts_df = spark.range(1).selectExpr(
        "explode(sequence(id, 5000)) AS value", "1 AS n"
    )
    assert "Broadcast" not in physical_plan(
        with_running_totals(counts_df, [], "value", ["n"]), capsys
    )


def test_join_fan_out_raises_error_with_table_name(spark):
    left_df = create_local_df(spark, [("a", 1), ("b", 2)], "name string, key int")
    valid_df = create_local_df(
        spark, [(1, 1.0), (7, 2.0), (7, 3.0)], "key int, x double"
    )
    duplicates_df = create_local_df(spark, [(2, 1.0), (2, 1.0)], "key int, y double")

    joined_df = join_one_to_one(left_df, {"sound": valid_df}, "key")
    assert sorted(map(tuple, joined_df.collect())) == [("a", 1, 1.0), ("b", 2, None)]
    with pytest.raises(
        SparkRuntimeException, match="Joining doubled changes the number of rows"
    ):
        join_one_to_one(
            left_df, {"sound": valid_df, "doubled": duplicates_df}, "key"
        ).count()
    with pytest.raises(GrainError, match="doubled"):
        require_grain(
            grain_report(left_df, {"doubled": duplicates_df}, "key"), ["doubled"]
        )


@pytest.mark.parametrize("broadcast_limit", [0, 4000])
def test_lookup_avoids_skew_from_hot_and_null_keys(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    key_expr = "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 20 END AS key"
    skewed_df = spark.range(4000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 3000, 4).selectExpr("id AS key", "id * 2 AS twice")
    result_df = look_up(skewed_df, {"doubles": lookup_df}, "key", ["id"])
    assert_same_rows(
        result_df, skewed_df.join(lookup_df, "key", "left").select("id", "key", "twice")
    )
    assert get_largest_partition_share(result_df) < 0.25


def test_status_history_splits_skewed_credit_across_partitions(spark, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", "32")
    credits_df = spark.range(60_000).selectExpr(
        "id AS sk_id_bureau", "id % 50 AS sk_id_curr"
    )
    statuses_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS sk_id_bureau",
        "-1 - pmod(hash(id), 96) AS months_balance",
        "'1' AS status",
    )
    history_df = build_status_history(statuses_df, credits_df)
    assert history_df.count() == 60_000
    partition_sizes = history_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)
