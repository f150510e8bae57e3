"""Streaming jobs for submitted applications, which include duplicate and late-arriving events.

A duplicate can arrive at any time, so processed ids are stored in a table instead of in unbounded
streaming state. This also allows any number of duplicates to be dropped before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.arithmetic import total
from creditloom.jobs.training_run import TrainingRun
from creditloom.operators.decisions import with_agency_decision
from creditloom.operators.frames import collect_timestamp_literal, aggregate_by
from creditloom.operators.ordering import first_row_per_key
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import KeyedTable, Table
from creditloom.streaming.job import StreamingJob

# Derived from epoch seconds, so the result is independent of the session time zone.
_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400)))"


class DailyDecisions(StreamingJob):
    """Aggregates submission counts and credit volume by UTC day and agency-score decision.

    Aggregation uses event time, so a late arrival counts towards the day it was submitted.
    """

    source = "application_intake"
    output_mode = "append"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self._days = KeyedTable(
            spark, f"{output_dir}/daily_totals", ["submitted_day", "decision"]
        )
        self._counted = Table(spark, f"{output_dir}/counted")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        decisions_df = with_agency_decision(stream_df)
        return decisions_df.select(
            "intake_id", "submitted_at", "decision", "amt_credit"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = _deduplicate_submissions(batch_df, self._counted)
        key_cols = self._days.key
        amounts_df = new_df.selectExpr(
            f"{_UTC_DAY} AS submitted_day",
            "decision",
            "1L AS n_applications",
            "amt_credit AS amt_credit_sum",
        )
        if self._days.exists():
            existing_df = self._days.read().join(
                amounts_df.select(key_cols).distinct(), key_cols, "left_semi"
            )
            amounts_df = amounts_df.unionByName(existing_df)
        sum_exprs = {name: total(name) for name in ("n_applications", "amt_credit_sum")}
        # Write the ids last: until they are saved, a replay treats the same submissions as new.
        self._days.upsert(aggregate_by(amounts_df, key_cols, sum_exprs), batch_id)
        self._counted.append(new_df.select("intake_id", "submitted_at"), batch_id)

    def read(self) -> DataFrame:
        return self._days.read()


class LiveScoring(StreamingJob):
    """Scores each submission once using a completed training run, and appends its decision."""

    source = "application_intake"
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, input_dir: str, run_dir: str, output_dir: str
    ):
        super().__init__(spark, input_dir, output_dir)
        run = TrainingRun(spark, run_dir)
        self._bundle = run.load_bundle()
        self._store = run.store
        self._decisions = Table(spark, f"{output_dir}/decisions")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = _deduplicate_submissions(batch_df, self._decisions)
        passthrough_cols = ["intake_id", CLIENT_KEY, "submitted_at"]
        scored_df = self._bundle.score(
            new_df, self._store.load(), ["intake_id"], passthrough_cols
        )
        self._decisions.append(scored_df, batch_id)

    def read(self) -> DataFrame:
        return self._decisions.read()


def _deduplicate_submissions(batch_df: DataFrame, processed_table: Table) -> DataFrame:
    """Return one row per submission that is not yet in ``processed_table``.

    Duplicates share their ``submitted_at``, so data files older than the batch's earliest
    submission are skipped.
    """
    new_df = first_row_per_key(batch_df, ["intake_id"], "submitted_at")
    if processed_table.exists():
        recent_df = processed_table.read().filter(
            f"submitted_at >= {collect_timestamp_literal(batch_df, 'min(submitted_at)')}"
        )
        new_df = new_df.join(recent_df.select("intake_id"), "intake_id", "left_anti")
    return cut_lineage(new_df)
