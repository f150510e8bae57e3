"""Tests for table replace, append and upsert operations, including their behaviour on failure."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from creditloom.errors import CreditloomError, ArtifactNotFoundError
from creditloom.features.store import FeatureStore, summarise_history
from creditloom.operators.frames import create_local_df
from creditloom.sources import tables
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.scratch import shared_folder
from creditloom.sources.tables import FORMATS, BucketedTable, KeyedTable, Table
from tests.support import assert_same_rows, day


def create_key_value_df(spark, **values):
    return create_local_df(spark, values.items(), "key string, value int")


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_values_and_types(spark, tmp_path, file_format):
    # Synthetic strings that incorrect CSV options would corrupt.
    texts = [None, "", " ", "NA", "null", '"', "a,b\r\nc\\"]
    rows = [
        (index, text, 1 / 3 if text else None, day(0.123))
        for index, text in enumerate(texts)
    ]
    original_df = create_local_df(
        spark, rows, "id int, text string, x double, at timestamp"
    )
    Table(spark, str(tmp_path), file_format).replace(original_df)
    loaded_df = Table(spark, str(tmp_path)).read()
    assert loaded_df.dtypes == original_df.dtypes
    assert sorted(loaded_df.collect()) == original_df.collect()


def test_replace_overwrites_table_atomically(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(ArtifactNotFoundError):
        table.read()
    first_version_df = table.replace(create_key_value_df(spark, a=1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
        )
    assert dict(table.read().collect()) == {"a": 1}
    table.replace(create_key_value_df(spark, b=2))
    assert dict(table.read().collect()) == {"b": 2}
    assert dict(first_version_df.collect()) == {"a": 1}


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(create_key_value_df(spark, a=batch_id), batch_id)
    assert sorted(row.value for row in table.read().collect()) == [0, 1]


def test_upsert_keeps_latest_value_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    batches = [
        {"a": 1, "b": 1},
        {"b": None, "c": 2},
        {"c": 3},
        {"a": 4},
        {},
        {"c": 5, "d": 5},
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(create_key_value_df(spark, **changes), batch_id)
        table.upsert(create_key_value_df(spark, replayed=0), batch_id)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_compaction_does_not_rewrite_large_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = Table(spark, str(tmp_path))
    base_df = table.replace(spark.range(100_000))
    for _ in range(5):
        table.append(spark.range(-1, 0, numPartitions=1))
    assert table.read().count() == 100_005
    assert set(base_df.inputFiles()) < set(table.read().inputFiles())
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 3


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 30_000)
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table, expected = BucketedTable(spark, str(tmp_path), ["id"]), {}
    keys_df = create_local_df(spark, [(0,), (0,), (7,), (10,), (-1,)], "id int")
    for batch_id, step in enumerate((1, 5, 7000, 7)):
        table.upsert(
            spark.range(0, 100_000, step).selectExpr("*", f"{step} AS value"), batch_id
        )
        expected |= dict.fromkeys(range(0, 100_000, step), step)
        matched_df = table.look_up(keys_df)
        assert sorted(matched_df.collect()) == [
            (key, expected[key]) for key in (0, 7, 10)
        ]
        bucket_rows = table.around(keys_df).collect()
        assert (
            set(matched_df.collect()) < set(bucket_rows) < expected.items()
            and len(bucket_rows) < 30_000
        )
        assert len(matched_df.inputFiles()) < 0.6 * len(table.read().inputFiles())
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.look_up(keys_df.limit(0)).collect() == []


def test_feature_store_tolerates_missing_but_not_corrupt_tables(
    spark, small_dir, tmp_path
):
    aggregates = summarise_history(SourceCatalog(spark, small_dir))
    store = FeatureStore(spark, str(tmp_path), "csv.gz")
    store.save({"bureau_agg": aggregates["bureau_agg"]})
    loaded = FeatureStore(spark, str(tmp_path)).load()
    assert_same_rows(loaded["bureau_agg"], aggregates["bureau_agg"])
    assert {name: df.dtypes for name, df in loaded.items()} == {
        name: df.dtypes for name, df in aggregates.items()
    }
    assert loaded["cc_agg"].count() == 0

    # Deliberately corrupt a data file.
    next(tmp_path.glob("bureau_agg/*/part-*")).write_bytes(b"not gzip")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.load()["bureau_agg"].collect()
    (tmp_path / "cc_agg" / "000001").mkdir(parents=True)
    with pytest.raises(ArtifactNotFoundError, match="cc_agg"):
        store.load()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CreditloomError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
