"""Test that shards are balanced, cover contiguous key ranges, and give each row a unique slot."""

from collections import Counter
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.llm.queries import balanced_shards
from creditloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    make_docs_df,
)


def shard_by_text(docs, n_shards):
    return assign_shards(docs, n_shards, F.col("text"), F.octet_length("text"))


def assert_balanced_and_contiguous(pdf: pd.DataFrame, n_shards: int) -> None:
    sizes = pdf.groupby("shard")["size"].sum()
    mean_size = pdf["size"].sum() / n_shards
    sizes = sizes.reindex(range(n_shards), fill_value=0)
    assert sizes.sum() == pdf["size"].sum()
    assert (sizes - mean_size).abs().max() <= max(0.02 * mean_size, pdf["size"].max())
    for _, slots in pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def collect_shard_assignments(sharded_df) -> pd.DataFrame:
    sized_df = sharded_df.withColumn(
        "size", F.greatest(F.octet_length("text"), F.lit(1))
    )
    return sized_df.toArrow().to_pandas().sort_values(["shard", "slot"])


@pytest.mark.parametrize("hot_ids", [range(5000, 6500), [7] * 1500, [None] * 1500])
def test_hot_key_is_split_across_shards(spark, like_a_cluster, hot_ids):
    rng = Random(1)
    rows = [(n, prose(rng, rng.randint(1, 12))) for n in range(3000)]
    rows += [(doc_id, "Mi, the same text over and over again") for doc_id in hot_ids]
    result = collect_shard_assignments(shard_by_text(make_docs_df(spark, rows), 12))
    assert_balanced_and_contiguous(result, 12)
    assert result["text"].tolist() == sorted(text for _, text in rows)


def test_edge_case_assignments_are_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "shard position _place _row range"
    )
    result = collect_shard_assignments(shard_by_text(docs, 40))
    assert_balanced_and_contiguous(result, 40)
    assert Counter(result["text"]) == Counter(EDGE_CASE_TEXTS * 2)
    assert set(result["_place"]) == set(result["_row"]) == {"mine"}
    assert (
        result.values.tolist()
        == collect_shard_assignments(
            shard_by_text(docs.repartition(2), 40)
        ).values.tolist()
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(documents(spark, []), 4).collect() == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = shard_by_text(
        documents(spark, [prose(Random(n), 5) for n in range(50)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards")).select(
        sharded_df.columns
    )
    assert sorted(reloaded_df.collect()) == sorted(sharded_df.collect())


def test_small_key_groups_in_sample_documents_are_not_split(spark, medium_dir):
    result = balanced_shards(spark, medium_dir).toArrow().to_pandas()
    assert_balanced_and_contiguous(result, 40)
    groups = result.groupby("text_crc32").agg(
        size=("size", "sum"), shards=("shard", "nunique")
    )
    assert groups[groups["size"] <= result["size"].max()]["shards"].max() == 1
