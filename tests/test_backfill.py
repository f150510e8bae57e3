"""Test that backfilled features match regular features computed as of each application date."""

import pytest

from creditloom.features.backfill import (
    BACKFILLED_SUMMARIES,
    build_point_in_time_features,
)
from creditloom.features.store import summarise_history
from creditloom.operators import hot_keys
from creditloom.plans.history import history_feature_backfill
from creditloom.sources.catalog import SourceCatalog
from tests.support import (
    assert_same_rows,
    run_sql,
    count_shuffled_rows,
    make_source_df,
    write_tables,
)

# Treat each application as a separate client whose history is the rows known before its decision.
_POINT_IN_TIME_SQL = """
    SELECT h.* REPLACE (a.sk_id_prev AS sk_id_curr {changes})
    FROM (SELECT DISTINCT sk_id_prev, sk_id_curr, days_decision AS d FROM previous_application) a
    JOIN {table} h ON h.sk_id_curr = a.sk_id_curr AND {known}"""
_POINT_IN_TIME_RULES = {
    "previous_application": (
        "h.days_decision < d",
        ", h.days_decision - d AS days_decision",
    ),
    "installments_payments": (
        "days_instalment < d",
        ", if(days_entry_payment < d, days_entry_payment, NULL) AS days_entry_payment"
        ", if(days_entry_payment < d, amt_payment, NULL) AS amt_payment",
    ),
    "pos_cash_balance": ("30 * (months_balance + 1) <= d", ""),
    "credit_card_balance": ("30 * (months_balance + 1) <= d", ""),
}


def test_features_are_point_in_time_correct(spark, messy_dir, tmp_path):
    as_of_tables = {
        table: run_sql(
            messy_dir,
            _POINT_IN_TIME_SQL.format(
                table=table, known=predicate, changes=replacements
            ),
        )
        for table, (predicate, replacements) in _POINT_IN_TIME_RULES.items()
    }
    sources = SourceCatalog(spark, messy_dir)
    as_of_sources = SourceCatalog(spark, write_tables(tmp_path, **as_of_tables))
    dated_applications = sources["previous_application"].filter(
        "days_decision IS NOT NULL"
    )
    expected = dated_applications.select(
        "sk_id_prev", "sk_id_curr", "days_decision"
    ).distinct()
    for summary in summarise_history(as_of_sources, BACKFILLED_SUMMARIES).values():
        by_application = summary.withColumnRenamed("sk_id_curr", "sk_id_prev")
        expected = expected.join(by_application, "sk_id_prev", "left")
    assert_same_rows(build_point_in_time_features(sources), expected)


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_feature_arrays_have_fixed_lengths_without_history(spark, request, tables):
    rows = history_feature_backfill(spark, request.getfixturevalue(tables)).collect()
    assert bool(rows) == (tables == "small_dir")
    assert all(tuple(map(len, row[3:])) == (12, 31, 16, 22) for row in rows)


def test_hot_key_handling_does_not_change_features(spark, messy_dir, monkeypatch):
    sources = SourceCatalog(spark, messy_dir)
    baseline_df = build_point_in_time_features(sources)
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 20)
    assert_same_rows(build_point_in_time_features(sources), baseline_df)


def test_payments_are_not_shuffled_once_per_application(spark):
    applications = [
        (client * 10 + n, client, -n) for client in range(20) for n in range(5)
    ]
    payments = [
        (client * 500 + n, client, -10.0 - n)
        for client in range(20)
        for n in range(500)
    ]
    tables = {
        "previous_application": ("sk_id_prev sk_id_curr days_decision", *applications),
        "installments_payments": ("row_seq sk_id_curr days_instalment", *payments),
        "pos_cash_balance": ("row_seq sk_id_curr months_balance", (1, 1, -2)),
        "credit_card_balance": ("row_seq sk_id_curr months_balance", (1, 1, -2)),
    }
    sources = {
        name: make_source_df(spark, name, *rows) for name, rows in tables.items()
    }
    n_shuffled_rows = count_shuffled_rows(
        spark, lambda: build_point_in_time_features(sources).collect()
    )
    assert len(payments) <= n_shuffled_rows < 1.5 * len(payments)
