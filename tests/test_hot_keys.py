"""Tests for skew handling: the hot-key and single-shuffle paths produce the same features."""

import pytest

from creditloom.features.installments import (
    aggregate_payments_by_installment,
    installment_features,
    summarise_installments,
)
from creditloom.operators import hot_keys
from tests.support import assert_same_rows, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

N_PAYMENTS = 4000


@pytest.fixture
def payments(spark):
    """Build skewed payments: client 0 has 10% of the rows and the other clients have 18 each."""
    return spark.range(N_PAYMENTS).selectExpr(
        "id AS row_seq",
        "IF(id % 10 = 0, 0, 1 + id DIV 20) AS sk_id_curr",
        "id DIV 20 AS sk_id_prev",
        "int(id % 17) AS num_instalment_number",
        "double(id % 2) AS num_instalment_version",
        "-30D * (id % 17) AS days_instalment",
        "days_instalment + id % 7 - 3 AS days_entry_payment",
        "100D AS amt_instalment",
        "100D - id % 3 AS amt_payment",
    )


def test_split_preserves_all_rows_and_handles_null_hot_key(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 3)
    df = spark.range(11).selectExpr("id", "nullif(id DIV 4, 0) AS key")
    regular_df, hot_df = hot_keys.split_hot_keys(df, "key")
    assert_same_rows(regular_df, df.filter("id >= 8"))
    assert_same_rows(hot_df, df.filter("id < 8"))


def test_hot_key_split_does_not_change_installment_features(payments, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 100)
    expected_df = summarise_installments(aggregate_payments_by_installment(payments))
    assert_same_rows(installment_features(payments), expected_df)


def test_payments_for_regular_keys_are_shuffled_once(spark, payments):
    n_shuffled_rows = count_shuffled_rows(spark, installment_features(payments).collect)
    assert N_PAYMENTS <= n_shuffled_rows < 1.1 * N_PAYMENTS
