"""End-to-end tests for the training job and the jobs and reports that use its saved artifacts."""

import csv
import json
import re
import shutil
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pytest import approx

from creditloom.errors import InputError, ArtifactNotFoundError
from creditloom.features.assembly import build_scoring_inputs
from creditloom.features.payments import summarise_payments
from creditloom.features.store import FeatureStore
from creditloom.jobs import scoring, training, uploads
from creditloom.jobs.rescoring import IncrementalDecisions, rescore_applicants
from creditloom.jobs.training_run import TrainingRun
from creditloom.models import reasons as reason_codes
from creditloom.models.boosting import RISK_MODEL
from creditloom.models.bundle import ModelBundle
from creditloom.models.importance import build_feature_catalog
from creditloom.models.reasons import compute_feature_contributions
from creditloom.models.vectors import vectorise
from creditloom.operators import decisions
from creditloom.operators.costs import CostAssumptions
from creditloom.plans import modelling
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import REQUIRED_FORM_COLUMNS
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import Table
from creditloom.streaming.applications import LiveScoring
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    index_by_key,
    physical_plan,
    read_table,
    collect_records,
    write_tables,
)
from tests.upload_rules import read_upload


@pytest.fixture(scope="module")
def probabilities(spark, messy_dir) -> dict[str, list[dict]]:
    rows = index_by_key(
        modelling.risk_model_training(spark, messy_dir), "dataset", "sk_id_curr"
    ).values()
    return {
        name: [row for row in rows if row["dataset"] == name]
        for name in ("train", "test")
    }


@pytest.fixture(scope="module")
def run(spark, messy_dir, probabilities) -> TrainingRun:
    return modelling.saved_run(spark, messy_dir)


@pytest.fixture(scope="module")
def bundle(run) -> ModelBundle:
    return run.load_bundle()


@pytest.fixture(scope="module")
def submitted(probabilities) -> dict[int, float]:
    return {row["sk_id_curr"]: row["probability"] for row in probabilities["test"]}


def get_expected_decision(row: dict) -> str:
    if row["probability"] > row["threshold"]:
        return "BLOQUEAR"
    return "REVISAR" if row["probability"] >= 0.8 * row["threshold"] else "APROVAR"


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_every_application_is_scored_once_and_auc_exceeds_chance(
    messy_dir, probabilities
):
    for name, rows in probabilities.items():
        client_ids = read_table(messy_dir, f"application_{name}")[
            "sk_id_curr"
        ].to_pylist()
        assert sorted(row["sk_id_curr"] for row in rows) == sorted(client_ids)
        assert all(0 <= row["probability"] <= 1 for row in rows)
    assert brute_force_auc(probabilities["train"]) > 0.6
    assert {(row["target"], row["fold"]) for row in probabilities["test"]} == {
        (None, None)
    }


def test_reported_threshold_minimises_loss(spark, messy_dir, probabilities, run):
    applications = index_by_key(
        read_table(messy_dir, "application_train"), "sk_id_curr"
    )
    scores = probabilities

    def compute_cost(row: dict, threshold: float) -> float:
        application = applications[row["sk_id_curr"]]
        is_rejected = row["probability"] >= threshold
        if row["target"]:
            return 0 if is_rejected else 0.8 * (application["amt_credit"] or 0)
        return 24 * (application["amt_annuity"] or 0) if is_rejected else 0

    thresholds = np.linspace(0.01, 0.99, 300)
    losses = [
        sum(compute_cost(row, threshold) for row in scores["train"])
        for threshold in thresholds
    ]
    (report,) = collect_records(modelling.training_run_report(spark, messy_dir))
    assert (
        report["threshold"]
        == scores["test"][0]["threshold"]
        == thresholds[np.argmin(losses)]
    )
    assert report["prejuizo_total"] == approx(min(losses))
    curve_df = modelling.model_cost_curve(spark, messy_dir).orderBy("grid_index")
    assert [row.prejuizo_total for row in curve_df.collect()] == approx(losses)
    assert report["approve_all_loss"] == approx(
        sum(compute_cost(row, 2) for row in scores["train"])
    )
    assert report["oof_auc"] == approx(brute_force_auc(scores["train"]))
    assert (report["n_train"], report["n_test"]) == (
        len(scores["train"]),
        len(scores["test"]),
    )

    (path,) = Path(run.folder.removeprefix("file:")).glob("dashboard/*/dashboard.json")
    dashboard = json.loads(path.read_text())
    assert dashboard["headline"] == report
    assert (len(dashboard["table_profiles"]), len(dashboard["top_features"])) == (8, 25)


def test_fold_summary_matches_out_of_fold_probabilities(
    spark, messy_dir, probabilities
):
    summary = index_by_key(modelling.fold_auc_summary(spark, messy_dir), "fold")
    folds = {
        k: [row for row in probabilities["train"] if row["fold"] == k]
        for k in range(1, 6)
    }
    aucs = [brute_force_auc(rows) for rows in folds.values()]
    for fold, rows in folds.items():
        row, label_counts = summary[fold], Counter(row["target"] for row in rows)
        assert (row["n_repaid"], row["n_defaults"]) == (
            label_counts[0],
            label_counts[1],
        )
        assert (
            row["auc"],
            row["auc_mean"],
            row["auc_std"],
            row["pooled_auc"],
        ) == approx(
            (
                aucs[fold - 1],
                np.mean(aucs),
                np.std(aucs),
                brute_force_auc(probabilities["train"]),
            )
        )


def test_importances_cover_all_features_by_source(spark, messy_dir, bundle):
    ranking = collect_records(
        modelling.split_importance(spark, messy_dir).orderBy("importance_rank")
    )
    assert ranking == sorted(
        ranking, key=lambda row: (-row["importance"], row["feature"])
    )
    assert Counter(row["source"] for row in ranking) == {
        "Principal": 140,
        "Periférica": 108,
    }
    n_splits = bundle.models[-1].toDebugString.count("If (")
    assert (
        sum(row["importance"] for row in ranking)
        == ranking[0]["total_splits"]
        == n_splits
    )

    top_features = index_by_key(
        modelling.top_features_by_source(spark, messy_dir), "scope", "scope_rank"
    )
    for scope in ("all", "Principal", "Periférica"):
        expected = [
            row["feature"] for row in ranking if scope in ("all", row["source"])
        ][:25]
        assert [
            top_features[scope, rank]["feature"] for rank in range(1, 26)
        ] == expected
    families = dict(
        build_feature_catalog(spark, bundle.features)
        .select("feature", "family")
        .collect()
    )
    assert all(
        row["family"] == families[row["feature"]] for row in top_features.values()
    )
    assert families.items() >= {
        ("bureau_amt_debt_sum", "history"),
        ("flag_ext_source_1_null", "external"),
        ("amt_req_credit_bureau_day", "financial"),
        ("annuity_income_ratio", "financial"),
        ("credit_goods_ratio", "financial"),
        ("income_per_member", "other"),
    }


def test_bundle_round_trip_preserves_folds_and_costs(
    spark, messy_dir, bundle, submitted, tmp_path
):
    rows = index_by_key(
        modelling.model_bundle_roundtrip(spark, messy_dir), "sk_id_curr"
    )
    assert {
        client_id: row["probability_after"] for client_id, row in rows.items()
    } == submitted
    for row in rows.values():
        fold_scores = row["fold_probabilities"]
        assert len(set(fold_scores)) == 5 and all(
            0 <= probability <= 1 for probability in fold_scores
        )
        assert (
            row["probability_before"]
            == row["probability_after"]
            == approx(np.mean(fold_scores))
        )
        assert list(row.values())[4:] == [bundle.threshold, 248, 0.2, 24]
    custom_costs = CostAssumptions(
        recovery_rate=0.35, term_months=6, void_unpriced=True
    )
    replace(bundle, costs=custom_costs).save(spark, str(tmp_path))
    assert ModelBundle.load(spark, str(tmp_path)).costs == custom_costs


def test_loaded_bundle_reproduces_submission(spark, messy_dir, submitted):
    assert dict(modelling.submission(spark, messy_dir).collect()) == submitted


def test_scoring_returns_input_rows_with_decisions(
    spark, messy_dir, run, submitted, tmp_path
):
    scored_df = scoring.score_applicants(spark, messy_dir, run.folder, str(tmp_path))
    original = read_table(messy_dir, "application_test")
    assert_same_rows(scored_df.drop("probability", "threshold", "decision"), original)
    rows = collect_records(scored_df)
    assert {row["sk_id_curr"]: row["probability"] for row in rows} == submitted
    assert all(row["decision"] == get_expected_decision(row) for row in rows)
    decision_counts_df = (
        Table(spark, str(tmp_path / "decision_mix")).read().select("decision", "n_rows")
    )
    assert Counter(dict(decision_counts_df.collect())) == Counter(
        row["decision"] for row in rows
    )


def test_missing_columns_and_history_are_scored_as_nulls(
    spark, messy_dir, run, bundle, tmp_path
):
    batch_df = SourceCatalog(spark, messy_dir)["application_test"]
    optional_cols = ["ext_source_2", "occupation_type", "own_car_age"]
    empty_history = FeatureStore(spark, str(tmp_path)).load()
    input_df = batch_df.drop(*optional_cols).selectExpr(
        "*", "9e9 AS inst_delay_trend", "0D AS probability"
    )
    actual_df = bundle.score(
        input_df, empty_history, keep=["sk_id_curr", "probability"]
    )
    unknown_clients_df = batch_df.selectExpr(
        "-sk_id_curr AS sk_id_curr",
        f"* EXCEPT (sk_id_curr, {', '.join(optional_cols)})",
        *(f"nullif({name}, {name}) AS {name}" for name in optional_cols),
    )
    expected_df = bundle.score(
        unknown_clients_df, run.store.load(), keep=["sk_id_curr"]
    )
    assert_same_rows(
        actual_df,
        expected_df.selectExpr("-sk_id_curr AS sk_id_curr", "* EXCEPT (sk_id_curr)"),
    )
    with pytest.raises(InputError, match="amt_credit"):
        bundle.score(batch_df.drop("amt_credit"), empty_history)


def test_scoring_requires_complete_bundle(spark, messy_dir, run, tmp_path):
    with pytest.raises(ArtifactNotFoundError, match="train a model first"):
        scoring.score_applicants(
            spark, messy_dir, str(tmp_path / "none"), str(tmp_path / "out")
        )
    bundle_dir = run.bundle_dir.removeprefix("file:")
    shutil.copytree(
        bundle_dir, tmp_path / "partial", ignore=shutil.ignore_patterns("3")
    )
    with pytest.raises(ArtifactNotFoundError, match="models/3"):
        ModelBundle.load(spark, str(tmp_path / "partial"))


def test_upload_scores_match_typed_rows_and_export_as_csv(
    spark, messy_dir, run, bundle, tmp_path
):
    result_df = uploads.score_uploads(
        spark, messy_dir, run.folder, str(tmp_path), separate_files=True
    )
    raw_uploads = collect_records(read_table(messy_dir, "application_uploads"))
    parsed = {
        upload["upload_id"]: read_upload(upload["csv_text"]) for upload in raw_uploads
    }
    accepted = {
        upload_id: rows
        for upload_id, (status, rows) in parsed.items()
        if status == "accepted"
    }
    typed_df = uploads.ingest_uploads(spark, messy_dir, str(tmp_path / "typed"))
    key_cols = ["upload_id", "record_no"]
    assert_same_rows(
        result_df,
        bundle.score(typed_df, run.store.load(), key_cols).select(result_df.columns),
    )

    scored = index_by_key(result_df, *key_cols)
    written = index_by_key(
        Table(spark, str(tmp_path / "scored_uploads")).read(), "upload_id"
    )
    assert written.keys() == accepted.keys()
    for upload_id, rows in accepted.items():
        csv_text = written[upload_id]["csv_text"]
        (path,) = tmp_path.glob(f"scored_files/*/upload_id={upload_id}/part-*")
        assert path.read_text() == csv_text + "\n"
        for record_no, (before, after) in enumerate(
            zip(rows, read_upload(csv_text)[1], strict=True), 1
        ):
            assert (
                float(after.pop("probability"))
                == scored[upload_id, record_no]["probability"]
            )
            assert after.pop("decision") == scored[upload_id, record_no]["decision"]
            assert after == before


def test_feature_contributions_sum_to_probability(
    spark, messy_dir, run, bundle, submitted, capsys
):
    batch_df = SourceCatalog(spark, messy_dir)["application_test"]
    inputs_df = build_scoring_inputs(
        batch_df, bundle.vocabulary, run.store.load(), ["sk_id_curr"]
    )
    vectors_df = cut_lineage(vectorise(inputs_df, bundle.features, ["sk_id_curr"]))
    contributions_df = compute_feature_contributions(
        bundle, run.tree_nodes(), vectors_df, ["sk_id_curr"]
    )
    plan = physical_plan(contributions_df, capsys)
    assert "BroadcastHashJoin" in plan and not re.search(
        r"hashpartitioning\([^)]*tree", plan
    )
    by_client = contributions_df.toArrow().to_pandas().groupby("sk_id_curr")
    assert (
        by_client["contribution"].sum() + by_client["base_probability"].max()
    ).to_dict() == approx(submitted, abs=1e-12)

    reasons = index_by_key(
        modelling.decision_reason_codes(spark, messy_dir), "sk_id_curr", "reason_rank"
    )
    adverse_ids = {
        client_id for client_id, p in submitted.items() if p >= 0.8 * bundle.threshold
    }
    assert {client_id for client_id, _ in reasons} == adverse_ids != set()
    features = index_by_key(inputs_df, "sk_id_curr")
    for (client_id, rank), reason in reasons.items():
        top_contributions = (
            by_client.get_group(client_id)["contribution"].nlargest(3).tolist()
        )
        assert reason["contribution"] == approx(top_contributions[rank - 1])
        assert reason["feature_value"] == features[client_id][reason["feature"]]


def test_null_and_duplicate_client_ids_get_reason_codes_per_record(
    spark, messy_dir, run, submitted, tmp_path, monkeypatch
):
    applications = read_table(messy_dir, "application_test")
    riskiest_id = max(submitted, key=submitted.get)
    application = index_by_key(applications, "sk_id_curr")[riskiest_id]
    batch = pa.Table.from_pylist(
        [application, {**application, "sk_id_curr": None}] * 2, applications.schema
    )
    data_dir = write_tables(tmp_path, application_test=batch)
    monkeypatch.setattr(decisions, "REVIEW_SHARE", 0.0)
    rows = collect_records(
        scoring.explain_decisions(spark, data_dir, run.folder, data_dir)
    )
    assert [row["sk_id_curr"] for row in rows] == ([riskiest_id] * 3 + [None] * 3) * 2
    contributions = [row["contribution"] for row in rows]
    assert contributions[:6] == approx(contributions[6:])

    # A single-record batch gets the same reason codes, even when the leaves are not broadcast.
    monkeypatch.setattr(reason_codes, "MAX_BROADCAST_STEPS", 0)
    data_dir = write_tables(tmp_path / "alone", application_test=batch[:1])
    single_record_reasons = collect_records(
        scoring.explain_decisions(spark, data_dir, run.folder, data_dir)
    )
    assert [row["contribution"] for row in single_record_reasons] == approx(
        contributions[:3]
    )


def test_applicant_without_reason_codes_is_retained(spark, small_dir, tmp_path):
    tables = {
        name: read_table(small_dir, name) for name in SourceCatalog(spark, small_dir)
    }
    tables["application_train"] = tables["application_train"][:100]
    data_dir = write_tables(tmp_path, **tables)
    single_tree_settings = replace(RISK_MODEL, max_rounds=1)
    rows = index_by_key(
        modelling.decision_reason_codes(spark, data_dir, single_tree_settings),
        "sk_id_curr",
    )
    assert sorted(rows) == sorted(tables["application_test"]["sk_id_curr"].to_pylist())
    assert {(row["feature"], row["feature_value"]) for row in rows.values()} == {
        (None, None)
    }


def test_csv_scoring_preserves_input_header_values_and_order(
    spark, messy_dir, run, tmp_path, configure
):
    # Synthetic batch: uppercase header, reordered columns, stale decision, null and duplicate IDs.
    header = [
        "Note",
        *(name.upper() for name in reversed(REQUIRED_FORM_COLUMNS)),
        "decision",
    ]
    input_records = [
        [
            f"0{n}, ok",
            *[f"{n % 7 + 1}.0"] * (len(header) - 3),
            ("", "NA", "5")[n % 3],
            "stale",
        ]
        for n in range(300)
    ]
    (tmp_path / "batch.csv").mkdir()
    for name, part in {"a": input_records[:10], "b": input_records[10:]}.items():
        with open(tmp_path / "batch.csv" / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([header, *part])
    configure("spark.sql.files.maxPartitionBytes", "8192")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scoring.score_applicants(
        spark, str(tmp_path / "batch.csv"), run.folder, str(tmp_path)
    )

    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("scored/*/part-*"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {
        ",".join([*header[:-1], "Probability", "Decision"])
    }
    scored = [record for part in parts for record in csv.reader(part[1:])]
    assert [record[:-2] for record in scored] == [
        record[:-1] for record in input_records
    ]
    assert [record[-2:] for record in scored[21:]] == [
        record[-2:] for record in scored[:-21]
    ]
    preview_df = (
        Table(spark, str(tmp_path / "preview")).read().select("probability", "decision")
    )
    assert preview_df.collect() == [
        (float(record[-2]), record[-1]) for record in scored[:25]
    ]


def test_fairness_audit_reports_metrics_per_segment(spark, messy_dir, probabilities):
    applications = index_by_key(
        read_table(messy_dir, "application_train"), "sk_id_curr"
    )
    bureau_client_ids = set(read_table(messy_dir, "bureau")["sk_id_curr"].to_pylist())
    segments = defaultdict(list)
    for row in probabilities["train"]:
        gender, days_birth = (
            applications[row["sk_id_curr"]][name]
            for name in ("code_gender", "days_birth")
        )
        for segment in (
            ("all", "all"),
            ("gender", "nan" if gender is None else gender),
            (
                "age",
                "nan" if days_birth is None else str(int(-days_birth // 3652.5) * 10),
            ),
            (
                "outside_history",
                "yes" if row["sk_id_curr"] in bureau_client_ids else "no",
            ),
        ):
            segments[segment].append(row)
    audit = index_by_key(
        modelling.decision_fairness_audit(spark, messy_dir), "dimension", "segment"
    )
    assert audit.keys() == segments.keys()
    for segment, rows in segments.items():
        counts = Counter((get_expected_decision(row), row["target"]) for row in rows)
        n_defaults = sum(row["target"] for row in rows)
        assert list(audit[segment].values())[2:] == [
            *(len(rows), n_defaults),
            *(
                counts[name, 0] + counts[name, 1]
                for name in ("APROVAR", "REVISAR", "BLOQUEAR")
            ),
            *(counts["APROVAR", 1], counts["BLOQUEAR", 0]),
            approx(brute_force_auc(rows)) if 0 < n_defaults < len(rows) else None,
        ]


def test_model_comparison_uses_baseline_holdout(spark, messy_dir, probabilities):
    applications = index_by_key(
        read_table(messy_dir, "application_train"), "sk_id_curr"
    )
    rows = index_by_key(modelling.model_comparison(spark, messy_dir), "sk_id_curr")
    assert {client_id: row["main_probability"] for client_id, row in rows.items()} == {
        row["sk_id_curr"]: row["probability"] for row in probabilities["train"]
    }
    holdout = [
        row | applications[client_id]
        for client_id, row in rows.items()
        if row["baseline_probability"]
    ]
    summary = holdout[0]
    defaulted = np.array([row["target"] == 1 for row in holdout])
    credit_loss = (
        np.array([0.8 * (row["amt_credit"] or 0) for row in holdout]) * defaulted
    )
    lost_revenue = (
        np.array([24 * (row["amt_annuity"] or 0) for row in holdout]) * ~defaulted
    )
    for model in ("main", "baseline"):
        scores = np.array([row[f"{model}_probability"] for row in holdout])
        losses = [
            np.where(scores >= t, lost_revenue, credit_loss).sum()
            for t in np.linspace(0.01, 0.99, 300)
        ]
        assert summary[f"{model}_loss"] == approx(min(losses))
        assert summary[f"{model}_auc"] == approx(
            brute_force_auc(holdout, f"{model}_probability")
        )
    assert (summary["winner"] == "main") == (
        summary["main_loss"] < summary["baseline_loss"]
    )

    (report,) = modelling.baseline_run_report(spark, messy_dir).collect()
    assert (report.n_train, report.n_holdout) == (
        len(rows) - len(holdout),
        len(holdout),
    )
    assert report.holdout_default_rate == approx(defaulted.mean())
    assert report.best_round == np.argmax(report.holdout_auc) + 1
    assert (
        report.roc_auc
        == approx(max(report.holdout_auc))
        == approx(summary["baseline_auc"])
    )
    n_rounds = min(report.best_round + report.patience, report.max_rounds)
    assert len(report.train_auc) == len(report.holdout_auc) == n_rounds
    assert (report.n_features, len(set(report.top_features))) == (173, 15)


def test_incremental_load_rescores_only_affected_clients(
    spark, messy_dir, run, submitted, tmp_path, monkeypatch
):
    payments = read_table(messy_dir, "installments_payments")
    is_new = pc.equal(payments["loaded_at"], pc.max(payments["loaded_at"]))
    earlier_payments_df = spark.createDataFrame(payments.filter(pc.invert(is_new)))
    sources = SourceCatalog(spark, messy_dir)
    table = IncrementalDecisions(spark, run.folder, str(tmp_path))
    table.refresh({**sources, "installments_payments": earlier_payments_df})
    before = index_by_key(table.read(), "sk_id_curr")

    # The first attempt fails after updating the features but before upserting the decisions.
    monkeypatch.setattr(table.decisions, "upsert", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.refresh(sources)
    job_args = (spark, messy_dir, run.folder, str(tmp_path))
    after = index_by_key(rescore_applicants(*job_args), "sk_id_curr")
    assert index_by_key(rescore_applicants(*job_args), "sk_id_curr") == after

    new_payment_counts = Counter(payments.filter(is_new)["sk_id_curr"].to_pylist())
    trends = index_by_key(
        summarise_payments(sources["installments_payments"]), "sk_id_curr"
    )
    assert {
        client_id: row["probability_after"] for client_id, row in after.items()
    } == submitted
    for client_id, row in after.items():
        assert row["n_new_payments"] == new_payment_counts[client_id]
        assert row["delay_trend_after"] == trends.get(client_id, {}).get(
            "inst_delay_trend"
        )
        assert row["decision_changed"] == (
            row["decision_before"] != row["decision_after"]
        )
        for name in ("delay_trend", "probability", "decision"):
            assert row[f"{name}_before"] == before[client_id][f"{name}_after"]
    rescored_df = spark.read.parquet(str(max((tmp_path / "decisions").iterdir())))
    assert (
        0
        < rescored_df.count()
        == len(new_payment_counts.keys() & after.keys())
        < len(after)
    )


def test_stream_scores_each_submission_once(spark, messy_dir, run, bundle, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    intake = read_table(messy_dir, "application_intake")
    for name, part in {"first": intake[:300], "overlapping": intake[200:]}.items():
        write_tables(input_dir / "application_intake.parquet", **{name: part})
        streamed_df = LiveScoring(
            spark, str(input_dir), run.folder, output_dir
        ).catch_up()
    distinct_df = SourceCatalog(spark, messy_dir)["application_intake"].distinct()
    batch_scored_df = bundle.score(
        distinct_df, run.store.load(), ["intake_id"], streamed_df.columns[:3]
    )
    assert_same_rows(streamed_df, batch_scored_df)


def test_resumed_run_fits_only_missing_folds(spark, small_dir, tmp_path):
    sources = SourceCatalog(spark, small_dir)
    run_dir = str(tmp_path)
    settings = replace(
        modelling.SHORT_RISK_MODEL, max_rounds=5, patience=1, min_leaf_rows=5
    )
    interrupted_run = TrainingRun(spark, run_dir)
    interrupted_run.start(sources, settings)
    interrupted_run.build_features(sources)
    assert interrupted_run.fit_folds([1, 2]) == [1, 2]
    # Simulate fold 3 failing after writing its files but before writing its commit marker.
    ignore_markers = shutil.ignore_patterns("*_version.json*")
    shutil.copytree(
        tmp_path / "folds" / "1", tmp_path / "folds" / "3", ignore=ignore_markers
    )
    mtimes_before_resume = get_file_mtimes(run_dir)

    resumed_run = TrainingRun(spark, run_dir)
    with pytest.raises(ArtifactNotFoundError, match="Fold 3"):
        resumed_run.finish()
    assert resumed_run.fit_folds() == [3, 4, 5]
    resumed_run.finish()
    assert (
        len(index_by_key(resumed_run.out_of_fold, "sk_id_curr"))
        == sources["application_train"].count()
    )
    mtimes_after_resume = get_file_mtimes(run_dir)
    assert mtimes_before_resume.items() <= mtimes_after_resume.items()

    TrainingRun(spark, run_dir).train(sources, settings)
    assert get_file_mtimes(run_dir) == mtimes_after_resume
    with pytest.raises(InputError, match="other settings"):
        TrainingRun(spark, run_dir).train(sources, replace(settings, seed=1))


def test_resumed_run_matches_uninterrupted_run(spark, messy_dir, probabilities):
    resumed = index_by_key(modelling.training_resume(spark, messy_dir), "sk_id_curr")
    assert len(resumed) == len(probabilities["train"])
    for expected in probabilities["train"]:
        row = resumed[expected["sk_id_curr"]]
        assert (row["fold"], row["probability"]) == (
            expected["fold"],
            expected["probability"],
        )
        assert row["reused"] == (row["fold"] <= 2)


def test_training_fails_on_invalid_input_before_writing(spark, small_dir, tmp_path):
    with pytest.raises(InputError, match="application_train is missing"):
        training.train_risk_model(spark, str(tmp_path), str(tmp_path / "run"))
    tables = {
        name: read_table(small_dir, name) for name in SourceCatalog(spark, small_dir)
    }
    tables["bureau"] = tables["bureau"].drop_columns("days_credit")
    with pytest.raises(
        InputError, match="bureau .* lacks required columns: days_credit"
    ):
        training.train_risk_model(
            spark, write_tables(tmp_path, **tables), str(tmp_path / "run")
        )
    assert not (tmp_path / "run").exists()
