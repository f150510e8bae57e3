"""Tests for CLI job dispatch and user-facing error messages."""

import pytest

from creditloom import cli
from creditloom.models.boosting import RISK_MODEL
from creditloom.plans.index import QUERIES
from creditloom.sources.tables import Table


def test_queries_command_lists_all_queries(capsys):
    assert cli.main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)


def test_help_lists_subcommands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "score-uploads" in capsys.readouterr().out


def test_query_command_writes_output_table(spark, small_dir, tmp_path):
    argv = [
        "query",
        "class_distribution",
        "--input",
        small_dir,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(argv) == 0
    assert Table(spark, str(tmp_path)).read().count() == 2


def test_options_override_short_preset(spark, small_dir, tmp_path, monkeypatch):
    captured = []
    monkeypatch.setattr(
        cli,
        "_train",
        lambda _, args: captured.append(cli._build_boosting_settings(RISK_MODEL, args)),
    )
    cli.main(
        [
            "train",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--short",
            "--seed",
            "7",
        ]
    )
    assert (captured[0].seed, captured[0].max_rounds) == (
        7,
        RISK_MODEL.shortened().max_rounds,
    )


def test_boosting_options_apply_only_to_model_queries(spark, small_dir, monkeypatch):
    captured = []

    def fake_query(spark, data_dir, settings=RISK_MODEL.shortened()):
        captured.append(settings)
        return spark.range(1)

    monkeypatch.setitem(QUERIES, "submission", fake_query)
    assert (
        cli.main(["query", "submission", "--input", small_dir, "--max-rounds", "300"])
        == 0
    )
    assert (captured[0].max_rounds, captured[0].n_leaves, captured[0].n_bins) == (
        300,
        8,
        RISK_MODEL.n_bins,
    )
    assert (
        cli.main(["query", "roc_auc", "--input", small_dir, "--max-rounds", "300"]) == 1
    )


def test_score_command_reports_missing_model(spark, small_dir, tmp_path, capsys):
    path_args = [
        "--input",
        small_dir,
        "--run",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["score", *path_args]) == 1
    assert "train a model first" in capsys.readouterr().err
