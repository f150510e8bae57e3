"""Test reports on a small synthetic portfolio against hand-calculated values."""

from math import log, sqrt
from statistics import stdev

import pytest
from pytest import approx

from creditloom.plans import data_quality, evaluation, history, portfolio
from creditloom.sources.schemas import SCHEMAS
from tests.support import index_by_key, make_source_table, write_tables

TABLES = {
    "application_train": (
        "sk_id_curr target ext_source_2 amt_credit amt_annuity organization_type days_employed",
        (1, 0, 0.9, 1000, 10, "Shop", -100),
        (2, 1, 0.6, 2000, 40, "Shop", 365243),
        (3, 0, 0.4, 3000, 100, None, -300),
        (4, 1, 0.2, 4000, None, "Mill", None),
        (5, 0, None, 50_000, 500, "Mill", -500),
    ),
    "application_test": (
        "sk_id_curr amt_credit organization_type",
        *((6, 1000, "Shop"), (7, 500, "Inn")),
    ),
    "bureau": (
        "sk_id_bureau sk_id_curr credit_active days_credit credit_day_overdue"
        " amt_credit_max_overdue amt_credit_sum amt_credit_sum_debt amt_annuity",
        (10, 1, "Active", -100, 0, 50, 400, 100, None),
        (11, 1, "ACTIVE", -300, 8, None, 200, 150, 5),
        (11, 2, None, 0, None, None, None, None, None),
        (12, 99, "Active", None, None, None, 0, 1, None),
    ),
    "bureau_balance": (
        "sk_id_bureau months_balance status",
        *((10, -6, "0"), (10, -4, "C"), (10, -3, "1"), (10, -3, "0"), (10, -2, "X")),
        *((10, -1, "6"), (10, 0, "5"), (11, 1, "1"), (77, -1, "2")),
    ),
    "previous_application": (
        "sk_id_prev sk_id_curr name_contract_status amt_application amt_credit amt_annuity"
        " amt_down_payment days_decision",
        (20, 1, "Approved", 100, 150, 10, None, -10),
        (20, 1, "Approved", 100, 150, 10, None, -10),
        (21, 1, "Refused", 200, 0, None, 5, -40),
        (22, 1, "Cancelled", None, 100, 40, 0, None),
    ),
    "installments_payments": (
        "row_seq sk_id_prev sk_id_curr days_instalment days_entry_payment amt_payment",
        *((1, 20, 1, -10, -4, 7), (2, 20, 1, -20, -22, 8), (3, 20, 1, -30, None, None)),
        *((4, 20, 1, -40, -50, 5), (5, 88, 3, 2, 3, 1)),
    ),
    "pos_cash_balance": (
        "row_seq sk_id_prev sk_id_curr months_balance sk_dpd",
        *((1, 20, 1, -5, 9), (2, 20, 1, -3, 4), (3, 21, 1, -2, 0), (4, 20, 1, 0, 50)),
    ),
    "credit_card_balance": (
        "row_seq sk_id_prev sk_id_curr months_balance amt_balance amt_credit_limit_actual"
        " amt_payment_current amt_inst_min_regularity amt_drawings_atm_current sk_dpd",
        (1, 21, 1, -1, 90, 100, 20, 10, 5, 0),
        (2, 21, 1, -2, 60, 100, None, 10, None, 6),
        (4, 23, 1, -5, 0, 100, 40, 10, 7, None),
        (3, 21, 1, -5, 30, 100, 10, 10, 1, 0),
        (5, 24, 2, -9, None, 100, None, None, None, None),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        name: make_source_table(
            name, (dict(zip(columns.split(), row, strict=True)) for row in rows)
        )
        for name, (columns, *rows) in TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


@pytest.fixture
def result(spark, folder):
    """Return a query runner that maps each row's first `n_keys` values to its remaining values."""

    def run_query(query, n_keys: int = 1) -> dict:
        df = query(spark, folder)
        rows_by_key = index_by_key(df, *df.columns[:n_keys])
        return {key: list(row.values())[n_keys:] for key, row in rows_by_key.items()}

    return run_query


def approx_ratios(*values):
    """Wrap non-null values in `approx`, allowing for the 0.00001 epsilon in ratio denominators."""
    return [None if value is None else approx(value, rel=2e-5) for value in values]


def threshold(index: int) -> float:
    return 0.01 + index * 0.98 / 299


def test_bureau_features(result):
    assert result(history.bureau_features) == {
        1: approx_ratios(
            2, 1, -200, -100, 100 * sqrt(2), 4, 8, 600, 250, 50, 0.5, 0.5, 1, 1, 0.5
        ),
        2: approx_ratios(1, 0, 0, 0, None, None, None, 0, 0, None, None, None, 1, 1, 0),
        99: approx_ratios(
            1, 1, None, None, None, None, None, 0, 1, None, 100_000, None, 1, 1, 1
        ),
    }


def test_previous_application_features(result):
    assert result(history.previous_application_features) == {
        1: approx_ratios(4, 2, 1, 0, 100, 150, 20, 1, -20, 2, 0.5, 0.25)
    }


def test_credit_card_features(result):
    latest_three = (0.6, 0.9, 0.3, 2, 6, 1.5, 1)
    all_four = (0.45, 0.9, sqrt(0.15), 2, 6, 7 / 3, 1)
    assert result(history.credit_card_features) == {
        1: approx_ratios(*latest_three, *all_four, *all_four, 0.15),
        2: [*[None] * 6, 1] * 3 + [None],
    }


def test_card_month_window_features(result):
    assert result(history.card_month_window_features) == {
        1: approx_ratios(1, 0.75, 6, 5, 0, *(2, 0.45, 6, 13, 0) * 2),
        2: [*[None] * 10, 1, None, None, 0, 0],
    }


def test_roll_rates(result):
    assert result(history.status_roll_rates, 2) == {
        (0, 0): [1, 0.5],
        (0, 1): [1, 0.5],
        (1, 0): [1, 1.0],
    }


def test_delinquency_spells(result):
    assert result(history.delinquency_spells, 2) == {
        (1, -5): [-5, 1, 9, 1],
        (1, -3): [-2, 2, 6, 2],
    }


def test_contract_history_rollup(result):
    assert result(history.contract_history_rollup) == {
        20: [1, "Approved", 150, 4, 20, 6, 3, 50, None],
        21: [1, "Refused", 0, 0, 0, None, 3, 6, 90],
        22: [1, "Cancelled", 100, 0, 0, None, 0, None, None],
    }


def test_null_profile(result):
    profile = result(data_quality.table_null_profile)
    assert profile["bureau_balance"] == [9, 3, 0, 0, "none"]
    assert profile["bureau"] == [4, 11, 20, approx(100 * 20 / 44), "high"]
    assert {name: row[1] for name, row in profile.items()} == {
        name: len(SCHEMAS[name].types) for name in TABLES
    }


def test_numeric_profile(result):
    profile = result(data_quality.numeric_column_profile)
    stddev = sqrt((11**2 + 10**2 + 9**2 + 8**2 + 38**2) / 4) * 1000
    assert profile["amt_credit"] == approx_ratios(
        0, 5, 12_000, stddev, 1000, 2000, 3000, 4000, 50_000, 1
    )
    assert profile["amt_annuity"][4:] == [10, 10, 40, 100, 500, 1]
    assert profile["own_car_age"] == [5, 0, *[None] * 7, 0]


def test_applicant_drift_psi(result):
    def approx_psi(*proportions: tuple[float, float]):
        return approx(sum((q - p) * log(q / p) for p, q in proportions))

    drift = result(portfolio.applicant_drift_report)
    epsilon = 0.0001
    organization_psi = approx_psi(
        (0.4, 0.5), (0.4, epsilon), (0.2, epsilon), (epsilon, 0.5)
    )
    assert drift["organization_type"] == [4, organization_psi]
    assert drift["amt_credit"] == [5, approx_psi((0.2, 1), *[(0.2, epsilon)] * 4)]
    assert drift["own_car_age"] == [1, 0]


# Risk scores are 0.1, 0.4, 0.6 and 0.8. Threshold indices 28 and 181 are the first above 0.1 and 0.6.
# Index 28 rejects client 3 (monthly payment 100); index 181 accepts client 2 (credit amount 2,000).


def test_confusion_matrix_at_optimal_threshold(result):
    optimal_threshold = approx(threshold(181))
    assert result(evaluation.confusion_at_optimum, 2) == {
        (0, 0): ["TN", 2, 24 * 110, optimal_threshold],
        (0, 1): ["FP", 0, 0, optimal_threshold],
        (1, 0): ["FN", 1, 1600, optimal_threshold],
        (1, 1): ["TP", 1, 4000, optimal_threshold],
    }


def test_cost_assumption_sensitivity(result):
    scenarios = result(evaluation.cost_assumption_sensitivity, 2)
    assert scenarios[20, 24] == approx_ratios(181, threshold(181), 1600, 4800, 3200)
    assert scenarios[0, 6] == approx_ratios(28, threshold(28), 600, 6000, 5400)
    assert scenarios[50, 12] == approx_ratios(181, threshold(181), 1000, 3000, 2000)


def test_thresholds_by_segment(result):
    assert result(evaluation.segment_thresholds) == {
        "Shop": approx_ratios(2, 28, threshold(28), 0, 1600),
        "Mill": approx_ratios(1, 0, 0.01, 0, 0),
        "nan": approx_ratios(1, 181, threshold(181), 0, 0),
    }


def test_default_rates_by_category_and_missingness(result):
    by_category = result(portfolio.default_rate_by_category, 2)
    assert by_category["organization_type", "Mill"] == approx_ratios(
        2, 1, 0.5, 1.25, 3200
    )
    assert by_category["organization_type", "nan"] == [1, 0, 0, 0, 0]
    assert by_category["code_gender", "nan"] == approx_ratios(5, 2, 0.4, 1, 4800)
    by_missingness = result(portfolio.default_rate_by_missingness)
    assert by_missingness["days_employed"] == [2, 3, 1, 0]
    assert by_missingness["amt_credit"] == approx_ratios(0, 5, None, 0.4)


def test_default_rates_by_decile(result):
    assert result(portfolio.default_rate_by_feature_decile, 2) == {
        ("annuity_credit_ratio", 0): [1, 1, 1, None, None],
        ("annuity_credit_ratio", 1): [2, 0, 0, 0.01, 0.01],
        ("annuity_credit_ratio", 6): [1, 1, 1, 0.02, 0.02],
        ("annuity_credit_ratio", 8): [1, 0, 0, 0.033333, 0.033333],
        ("bureau_debt_ratio_mean", 0): [4, 2, 0.5, None, None],
        ("bureau_debt_ratio_mean", 1): [1, 0, 0, 0.5, 0.5],
        ("inst_delay_trend", 0): approx_ratios(3, 2, 2 / 3, None, None),
        ("inst_delay_trend", 1): [1, 0, 0, 0, 0],
        ("inst_delay_trend", 6): [1, 0, 0, 4, 4],
    }


def test_thin_file_default_rates(result):
    assert result(portfolio.thin_file_default_rates, 6) == {
        (1, 1, 1, 1, 1, 1): [1, 0, 0],
        (1, 0, 0, 0, 0, 1): [1, 1, 1],
        (0, 0, 0, 1, 0, 0): [1, 0, 0],
        (0, 0, 0, 0, 0, 0): [2, 1, 0.5],
    }


def test_feature_target_correlation(result):
    correlations = result(portfolio.feature_target_correlation)
    # The scores' deviations from the mean (0.525) are 0.375, 0.075, -0.125 and -0.325.
    assert correlations["ext_source_2"] == approx_ratios(4, -0.25 / sqrt(0.2675))
    assert correlations["bureau_n_credits"] == approx_ratios(2, -1)
    assert correlations["inst_delay_trend"] == [2, None]


def test_orphan_key_audit(result):
    audit = result(data_quality.orphan_key_audit, 2)
    assert audit["bureau", "sk_id_curr"] == [4, 3, 1, 1, 2]
    assert audit["bureau_balance", "sk_id_bureau"] == [9, 3, 1, 1, 7]
    assert audit["credit_card_balance", "sk_id_prev"] == [5, 3, 2, 2, 3]
    assert audit["previous_application", "sk_id_curr"] == [4, 1, 0, 0, 4]


def test_leakage_audit(result):
    assert result(data_quality.leakage_audit, 2) == {
        ("bureau", "days_credit"): [2, 1, 1, 1, 0],
        ("bureau_balance", "months_balance"): [7, 2, 0, 2, 1],
        ("previous_application", "days_decision"): [3, 0, 1, 0, -10],
        ("installments_payments", "days_instalment"): [4, 1, 0, 1, 2],
        ("installments_payments", "days_entry_payment"): [3, 1, 1, 1, 3],
        ("pos_cash_balance", "months_balance"): [3, 1, 0, 1, 0],
        ("credit_card_balance", "months_balance"): [5, 0, 0, 0, -1],
    }


def test_delay_stddev_avoids_catastrophic_cancellation(spark, tmp_path):
    delay_samples = [
        (365243, 365244, 365244),
        (365243.1, 365243.2, 365243.3),
        (1e9, 1e9 + 1, 1e9 + 2),
    ]
    # Due days that put the three installments into one, two or three aggregation buckets.
    schedules = [(-1, -2, -3), (-1, -2, -400), (-1, -100, -400)]
    cases = [
        (delays, sign, due_days)
        for delays in delay_samples
        for sign in (1, -1)
        for due_days in schedules
    ]
    columns = (
        "sk_id_curr sk_id_prev num_instalment_number days_instalment days_entry_payment"
    )
    rows = [
        dict(
            zip(columns.split(), (client_id, 1, index, day, day + sign * delay)),
            row_seq=index,
        )
        for client_id, (delays, sign, due_days) in enumerate(cases)
        for index, (delay, day) in enumerate(zip(delays, due_days))
    ]
    payments = make_source_table("installments_payments", rows)
    data_dir = write_tables(tmp_path, installments_payments=payments)
    actual = index_by_key(
        history.installment_lifetime_features(spark, data_dir), "sk_id_curr"
    )
    for client_id, (delays, sign, _) in enumerate(cases):
        assert actual[client_id]["dpd_std"] == approx(stdev(delays), abs=1e-9)
        assert actual[client_id]["early_days_std"] == approx(
            stdev(delays) * (sign < 0), abs=1e-9
        )
