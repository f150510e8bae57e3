"""Run the credit-risk jobs and queries from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from creditloom.errors import CreditloomError
from creditloom.jobs import (
    applicants,
    baseline,
    ingest,
    installments,
    rescoring,
    scoring,
    training,
    uploads,
)
from creditloom.models.boosting import BASELINE_MODEL, RISK_MODEL, BoostingSettings
from creditloom.operators.costs import DEFAULT_COSTS, CostAssumptions
from creditloom.operators.decisions import PREVIEW_ROWS
from creditloom.plans.index import QUERIES
from creditloom.session import session_builder
from creditloom.sources.tables import FORMATS, Table
from creditloom.streaming.applications import DailyDecisions, LiveScoring
from creditloom.streaming.history import (
    InstallmentLedger,
    BureauArrears,
    RecentPayments,
)
from creditloom.streaming.uploads import UploadIntake

# Jobs that only require an input and an output directory.
_PLAIN_JOBS = {
    "narrow": ingest.narrow_tables,
    "backfill": training.backfill_features,
    "export-installments": installments.export_installment_features,
    "refresh-installments": installments.refresh_installment_features,
    "merge-applicants": applicants.merge_submissions,
    "ingest-uploads": uploads.ingest_uploads,
}
_STREAMS = {
    "stream-ledger": InstallmentLedger,
    "stream-recent-payments": RecentPayments,
    "stream-arrears": BureauArrears,
    "stream-daily-decisions": DailyDecisions,
    "stream-uploads": UploadIntake,
    "stream-scoring": LiveScoring,
}
_BOOSTING_OPTIONS = {
    "max_rounds": int,
    "patience": int,
    "learning_rate": float,
    "n_leaves": int,
    "min_leaf_rows": int,
    "seed": int,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:34}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    try:
        args.execute(session_builder(f"creditloom {args.command}").getOrCreate(), args)
    except CreditloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_simple_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _PLAIN_JOBS[args.command](spark, args.input, args.output)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.load_exports(spark, args.input, args.output, line_breaks=args.line_breaks)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    training.build_feature_store(spark, args.input, args.output, args.format)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    costs = CostAssumptions(args.recovery_rate, args.term_months, args.void_unpriced)
    training.train_risk_model(
        spark,
        args.input,
        args.output,
        _build_boosting_settings(RISK_MODEL, args),
        costs,
    )
    training.publish_dashboard(spark, args.input, args.output).show(vertical=True)


def _run_baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_boosting_settings(BASELINE_MODEL, args)
    baseline.train_baseline(spark, args.input, args.output, settings, args.features)
    baseline.BaselineRun(spark, args.output).report().show(vertical=True, truncate=80)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    scoring.score_applicants(spark, args.input, args.run, args.output)
    for report in ("preview", "decision_mix"):
        Table(spark, f"{args.output}/{report}").read().show(PREVIEW_ROWS)


def _run_rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    decisions = rescoring.rescore_applicants(spark, args.input, args.run, args.output)
    decisions.filter("decision_changed").show()


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> None:
    scoring.explain_decisions(spark, args.input, args.run, args.output, args.reasons)


def _run_score_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    uploads.score_uploads(spark, args.input, args.run, args.output, args.separate_files)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    run_args = [args.run] if "run" in args else []
    job = _STREAMS[args.command](spark, args.input, *run_args, args.output)
    job.start(args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    settings = {
        name: _build_boosting_settings(parameter.default, args)
        for name, parameter in inspect.signature(query).parameters.items()
        if isinstance(parameter.default, BoostingSettings)
    }
    if not settings and any(name in args for name in _BOOSTING_OPTIONS):
        raise CreditloomError(
            f"{args.name} trains no model, so it takes no model settings."
        )
    result = query(spark, args.input, **settings)
    if args.output:
        result = Table(spark, args.output).replace(result)
    result.show()


def _build_boosting_settings(
    defaults: BoostingSettings, args: argparse.Namespace
) -> BoostingSettings:
    overrides = {
        name: getattr(args, name) for name in _BOOSTING_OPTIONS if name in args
    }
    return replace(defaults.shortened() if args.short else defaults, **overrides)


def _get_docstring_summary(obj: Callable) -> str:
    return obj.__doc__.splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job_parser(
        name: str, handler: Callable, doc_source: Callable, needs_run: bool = False
    ):
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(doc_source),
            description=doc_source.__doc__,
        )
        subparser.set_defaults(execute=handler)
        subparser.add_argument(
            "--input", required=True, help="folder with the source tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        if needs_run:
            subparser.add_argument(
                "--run", required=True, help="output folder of a finished train"
            )
        return subparser

    def add_boosting_options(
        subparser: argparse.ArgumentParser, defaults: BoostingSettings | None
    ):
        subparser.add_argument(
            "--short", action="store_true", help="use a few small trees"
        )
        for name, arg_type in _BOOSTING_OPTIONS.items():
            flag = f"--{name.replace('_', '-')}"
            help_text = (
                f"default {getattr(defaults, name)}"
                if defaults
                else "for a model query"
            )
            subparser.add_argument(
                flag, type=arg_type, default=argparse.SUPPRESS, help=help_text
            )

    add_job_parser("ingest", _run_ingest, ingest.load_exports).add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether values hold line breaks; by default a scan finds the files where they do",
    )
    add_job_parser("features", _features, training.build_feature_store).add_argument(
        "--format", choices=FORMATS, default="parquet"
    )

    train_parser = add_job_parser("train", _train, training.train_risk_model)
    add_boosting_options(train_parser, RISK_MODEL)
    train_parser.add_argument(
        "--recovery-rate", type=float, default=DEFAULT_COSTS.recovery_rate
    )
    train_parser.add_argument(
        "--term-months", type=int, default=DEFAULT_COSTS.term_months
    )
    train_parser.add_argument(
        "--void-unpriced",
        action="store_true",
        help="rule out thresholds with an unpriced error",
    )

    baseline_parser = add_job_parser("baseline", _run_baseline, baseline.train_baseline)
    add_boosting_options(baseline_parser, BASELINE_MODEL)
    baseline_parser.add_argument(
        "--features", help="output folder of export-installments, to reuse"
    )

    add_job_parser("score", _score, scoring.score_applicants, needs_run=True)
    add_job_parser(
        "rescore", _run_rescore, rescoring.rescore_applicants, needs_run=True
    )
    add_job_parser(
        "explain", _run_explain, scoring.explain_decisions, needs_run=True
    ).add_argument(
        "--reasons", type=int, default=scoring.N_REASONS, help="reasons per applicant"
    )
    add_job_parser(
        "score-uploads", _run_score_uploads, uploads.score_uploads, needs_run=True
    ).add_argument(
        "--separate-files", action="store_true", help="also write one file per upload"
    )
    for name, job_fn in _PLAIN_JOBS.items():
        add_job_parser(name, _run_simple_job, job_fn)
    for name, stream_cls in _STREAMS.items():
        add_job_parser(
            name, _run_stream, stream_cls, needs_run=stream_cls is LiveScoring
        ).add_argument(
            "--every", help='keep running, at an interval such as "1 minute"'
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a named query and show its first rows."
    )
    query_parser.set_defaults(execute=_run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--input", required=True, help="folder with the source tables"
    )
    query_parser.add_argument(
        "--output", help="folder to write the whole result to, as Parquet"
    )
    add_boosting_options(query_parser, None)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser
