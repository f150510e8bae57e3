"""Tests for categorical encoding with both inline and join-based lookups."""

import pytest

from creditloom.operators import encoding
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.frames import create_local_df

INPUT_SCHEMA = "sk_id_curr bigint, job string, `home type` string"


@pytest.fixture(params=["inline", "joined"], autouse=True)
def either_way(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 1)


@pytest.fixture
def training(spark):
    rows = [
        (1, "b", "unknown"),
        (2, "Z", "flat"),
        (3, None, "villa"),
        (4, "x'${y}\\", "flat"),
    ]
    return create_local_df(spark, rows, INPUT_SCHEMA)


def collect_encoded_rows(vocabulary, df, **options) -> list[tuple]:
    return [
        tuple(row)[1:] for row in sorted(vocabulary.encode(df, **options).collect())
    ]


def test_codes_follow_code_point_order_with_null_as_a_category(training):
    assert collect_encoded_rows(Vocabulary.learn(training), training) == [
        (1, 1),
        (0, 0),
        (2, 2),
        (3, 0),
    ]


def test_unseen_values_map_to_unknown_or_next_unused_code(spark, training):
    unseen_df = create_local_df(
        spark, [(1, "new", "tent"), (2, None, None), (3, "B", "flat")], INPUT_SCHEMA
    )
    codes = collect_encoded_rows(
        Vocabulary.learn(training), unseen_df, count_unseen=True
    )
    assert codes == [(4, 1, 2), (2, 1, 1), (4, 0, 1)]


def test_nulls_are_preserved_without_null_category(training):
    vocabulary = Vocabulary.learn(training, null_category=None)
    assert [job for job, _ in collect_encoded_rows(vocabulary, training)] == [
        1,
        0,
        None,
        2,
    ]
    assert vocabulary.sizes == {"job": 3, "home type": 3}


def test_high_cardinality_column_is_encoded_across_partitions(spark, like_a_cluster):
    df = spark.range(3000).selectExpr(
        "id AS sk_id_curr", "format_string('%05d', id) AS job"
    )
    encoded_df = Vocabulary.learn(df).encode(df)
    assert encoded_df.filter("job = sk_id_curr").count() == 3000


def test_encoding_is_noop_without_string_columns(spark):
    df = spark.range(2).selectExpr("id AS sk_id_curr", "id * 3 AS amount")
    assert collect_encoded_rows(Vocabulary.learn(df), df) == [(0,), (3,)]
