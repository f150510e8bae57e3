"""Tests for feature null handling, tie-breaking and windows against hand-computed values."""

import numpy as np
import pytest
from pytest import approx

from creditloom.features import bureau, installments, payments, snapshots
from creditloom.features.application import clean_applications
from creditloom.operators.frames import create_local_df, aggregate_by
from creditloom.operators.horizons import (
    Rollup,
    build_aggregate_exprs,
    over,
    lookback_horizons,
    build_statistics,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    physical_plan,
    collect_records,
    make_source_df,
)

PAYMENT_COLUMNS = (
    "sk_id_curr sk_id_prev row_seq num_instalment_number num_instalment_version"
    " days_instalment days_entry_payment amt_instalment amt_payment"
)


@pytest.fixture
def split_payments(spark):
    """Build three installments: one paid early, one paid in two parts and one unpaid."""
    return make_source_df(
        spark,
        "installments_payments",
        PAYMENT_COLUMNS,
        (1, 10, 4, 3, 2, -30, None, 150, None),
        (1, 10, 3, 2, 1, -90, -50, 100, 40),
        (1, 10, 2, 2, 1, -90, -92, 100, 60),
        (1, 10, 1, 1, 1, -200, -205, 100, 100),
    )


def assert_columns_approx_equal(row: dict, **expected) -> None:
    assert {name: row[name] for name in expected} == approx(expected)


def test_external_score_statistics_ignore_nulls(spark):
    applications_df = make_source_df(
        spark,
        "application_test",
        "sk_id_curr ext_source_1 ext_source_2 ext_source_3",
        (1, 0.2, 0.4, 0.6),
        (2, 0.5, None, None),
        (3, None, None, None),
    )
    columns = [
        f"ext_source_{name}" for name in ("mean", "min", "max", "std", "product")
    ]
    cleaned = (
        clean_applications(applications_df)
        .orderBy("sk_id_curr")
        .select(*columns)
        .collect()
    )
    assert tuple(cleaned[0]) == approx((0.4, 0.2, 0.6, 0.2, 0.048))
    assert tuple(cleaned[1]) == (0.5, 0.5, 0.5, None, 0.5)
    assert tuple(cleaned[2]) == (None, None, None, None, 1.0)


def test_days_employed_sentinel_is_nulled_and_flagged(spark):
    applications_df = make_source_df(
        spark,
        "application_test",
        "sk_id_curr days_employed days_birth amt_credit amt_income_total",
        (1, 365243, -14610, 5.0, 0.0),
        (2, None, None, 5.0, -1e-5),
    )
    cleaned = index_by_key(clean_applications(applications_df), "sk_id_curr")
    assert_columns_approx_equal(
        cleaned[1],
        days_employed=None,
        flag_days_employed_anomaly=1,
        flag_years_employed_null=1,
    )
    assert_columns_approx_equal(cleaned[1], age_years=40, credit_income_ratio=500_000)
    assert_columns_approx_equal(
        cleaned[2],
        flag_days_employed_anomaly=0,
        age_years=None,
        credit_income_ratio=None,
    )


def test_cleaning_handles_missing_optional_and_extra_columns(spark):
    applications_df = make_source_df(
        spark, "application_test", "sk_id_curr ext_source_2", (1, 0.3)
    )
    subset_df = applications_df.drop(
        "ext_source_1", "ext_source_3", "days_last_phone_change"
    )
    (row,) = collect_records(
        clean_applications(subset_df.selectExpr("*", "7 AS `branch no.`"))
    )
    assert_columns_approx_equal(
        row, ext_source_min=0.3, ext_source_std=None, **{"branch no.": 7}
    )
    assert "flag_ext_source_1_null" not in row


def test_installment_features_count_amount_due_once(split_payments):
    (row,) = collect_records(installments.installment_features(split_payments))
    assert_columns_approx_equal(
        row, instalment_count=3, num_instalment_version_nunique=2, underpayment_sum=150
    )
    assert_columns_approx_equal(
        row, dpd_mean=17.5, late_days_mean=20, is_late_mean=1 / 3
    )
    assert_columns_approx_equal(row, dpd_mean_last_90d=40, is_late_mean_last_90d=0.5)


def test_payment_summary_counts_each_partial_payment_as_underpaid(split_payments):
    (row,) = collect_records(payments.summarise_payments(split_payments))
    assert_columns_approx_equal(
        row, inst_n_3m=3, inst_is_very_late_sum_3m=1, inst_underpaid_sum_3m=100
    )
    assert_columns_approx_equal(
        row, inst_delay_mean_3m=19, inst_delay_mean_12m=11, inst_delay_trend=8
    )


def test_schedule_uses_first_non_null_value_in_export_order(spark):
    payments_df = make_source_df(
        spark,
        "installments_payments",
        PAYMENT_COLUMNS,
        (1, 10, 9, 1, 3, -70, -1, 300, None),
        (1, 10, 5, 1, 2, -60, None, None, None),
        (1, 10, 2, 1, 1, None, None, None, None),
        (1, 10, 1, None, 0, -10, -10, 1, 1),
    )
    (row,) = collect_records(
        installments.aggregate_payments_by_installment(payments_df)
    )
    assert_columns_approx_equal(
        row,
        num_instalment_version=1,
        days_instalment=-60,
        amt_instalment=300,
        amt_payment=0,
    )


def test_empty_window_has_null_count(spark):
    bureau_df = make_source_df(
        spark, "bureau", "sk_id_bureau sk_id_curr", (10, 1), (10, 1), (20, 2), (20, 3)
    )
    statuses_df = make_source_df(
        spark,
        "bureau_balance",
        "sk_id_bureau months_balance status",
        *[(10, 0, "5"), (10, -1, "2"), (10, -3, "C"), (10, -4, "1"), (10, -13, "4")],
        *[(20, -7, "02"), (99, -1, "5")],
    )
    clients = index_by_key(
        bureau.summarise_arrears(statuses_df, bureau_df), "sk_id_curr"
    )
    assert clients.keys() == {1, 2, 3}
    assert_columns_approx_equal(
        clients[1], bb_status_mean_3m=1, bb_status_max_3m=2, bb_n_records_3m=2
    )
    assert_columns_approx_equal(clients[1], bb_status_std_6m=1, bb_n_records_12m=3)
    assert_columns_approx_equal(
        clients[2], bb_n_records_6m=None, bb_status_mean_12m=0, bb_status_std_12m=None
    )


def test_month_ties_are_broken_by_lowest_row_seq(spark):
    rows = [(1, seq, -1, seq) for seq in (9, 4, 7, 5)]
    loans_df = make_source_df(
        spark, "pos_cash_balance", "sk_id_curr row_seq months_balance sk_dpd", *rows
    )
    assert_columns_approx_equal(
        collect_records(snapshots.summarise_loans(loans_df))[0],
        pos_dpd_sum_3m=4 + 5 + 7,
        pos_n_6m=4,
    )


def test_point_in_time_lateness_ignores_payment_on_cutoff_day(spark):
    def compute_lateness(payment_day):
        columns = "sk_id_curr days_instalment days_entry_payment"
        df = make_source_df(
            spark, "installments_payments", columns, (1, -70, payment_day)
        )
        return index_by_key(payments.compute_lateness_at_cutoffs(df), "cutoff_day")

    paid_on_cutoff = compute_lateness(-30)
    unpaid = compute_lateness(None)
    assert paid_on_cutoff.keys() == {-60, -30, 0}
    assert paid_on_cutoff[-30] == unpaid[-30]
    assert_columns_approx_equal(paid_on_cutoff[0], n_open=0, n_late=1, delay_mean=40)


def test_two_stage_rollup_matches_direct_aggregation(spark):
    rng = np.random.default_rng(1)
    rows = [
        (int(key), int(age), None if value > 6 else float(value))
        for key, age, value in rng.integers((0, -20, -9), (40, 1, 10), (200, 3))
    ]
    history_df = create_local_df(spark, rows, "key int, age int, value double")
    statistics = build_statistics(
        "value", "mean", "min", "max", "std", "sum", "count", "nunique"
    )
    statistics += over(lookback_horizons("age", (2, 9), "_{}"), *statistics)
    rollup = Rollup(statistics)
    assert_same_rows(
        rollup.combine(rollup.tally(history_df, ["key"]), ["key"]),
        aggregate_by(history_df, ["key"], build_aggregate_exprs(statistics)),
    )


def test_payment_summary_applies_window_limit_before_single_shuffle(
    spark, small_dir, capsys
):
    df = spark.read.parquet(f"{small_dir}/installments_payments.parquet")
    plan = physical_plan(payments.summarise_payments(df), capsys)
    assert "row_number(), 12, Partial" in plan
    assert plan.count(") Exchange") == 1
    assert "loaded_at" not in plan


def test_status_month_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    df = spark.read.parquet(f"{small_dir}/bureau_balance.parquet")
    plan = physical_plan(bureau.preaggregate_statuses(df), capsys)
    assert "GreaterThanOrEqual(months_balance,-12), LessThan(months_balance,0)" in plan
