"""Incrementally rescore pending applicants as new payment loads arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.payments import summarise_payments
from creditloom.features.store import FeatureStore, summarise_history
from creditloom.functions.sql import alias_expressions
from creditloom.jobs.training_run import TrainingRun
from creditloom.operators.frames import with_sql_columns, aggregate_by
from creditloom.operators.joins import recompute_keys
from creditloom.sources.catalog import SourceCatalog, require_columns
from creditloom.sources.schemas import CLIENT_KEY
from creditloom.sources.scratch import cut_lineage
from creditloom.sources.tables import KeyedTable

_TRACKED_COLUMNS = ("delay_trend", "probability", "decision")
# Loads are identified by epoch microseconds. This sentinel timestamp precedes all real loads.
_NO_LOAD_SENTINEL = -62_000_000_000_000_000
_LOAD_WATERMARK_EXPR = (
    f"coalesce(unix_micros(timestamp(max(loaded_at))), {_NO_LOAD_SENTINEL})"
)


class IncrementalDecisions:
    """An incrementally updated decision table with a dedicated feature store and a fixed model.

    A refresh updates the payment features idempotently, then upserts the decisions with the load
    timestamp as the batch ID. An interrupted refresh is therefore safe to retry.
    """

    def __init__(self, spark: SparkSession, run_dir: str, output_dir: str):
        self._bundle = TrainingRun(spark, run_dir).load_bundle()
        self.store = FeatureStore(spark, f"{output_dir}/feature_store")
        self.decisions = KeyedTable(spark, f"{output_dir}/decisions", [CLIENT_KEY])

    def refresh(self, sources: Mapping[str, DataFrame]) -> None:
        """Rescore applicants in unprocessed payment loads. The first call scores all applicants."""
        payments_df = require_columns(
            sources["installments_payments"], ["loaded_at"], "The payments"
        )
        source_watermark = payments_df.selectExpr(_LOAD_WATERMARK_EXPR).first()[0]
        applicants_df = sources["application_test"]
        if not self.decisions.exists():
            self.store.save(summarise_history(sources))
            before_exprs = {
                f"{name}_before": f"{name}_after" for name in _TRACKED_COLUMNS
            }
            changes_df = with_sql_columns(
                self._score(applicants_df), {**before_exprs, "n_new_payments": "0L"}
            )
        elif source_watermark > (stored_watermark := self.decisions.last_batch_id()):
            new_payments_df = payments_df.filter(
                f"loaded_at > timestamp_micros({stored_watermark})"
            )
            affected_clients_df = cut_lineage(
                aggregate_by(
                    new_payments_df, [CLIENT_KEY], {"n_new_payments": "count(*)"}
                )
            )
            features_df = recompute_keys(
                payments_df, affected_clients_df, CLIENT_KEY, summarise_payments
            )
            self.store.update("inst_agg", features_df)
            previous_df = self.decisions.read().selectExpr(
                CLIENT_KEY,
                *(f"{name}_after AS {name}_before" for name in _TRACKED_COLUMNS),
            )
            rescored_df = self._score(
                applicants_df.join(affected_clients_df, CLIENT_KEY, "left_semi")
            )
            changes_df = rescored_df.join(previous_df, CLIENT_KEY, "left").join(
                affected_clients_df, CLIENT_KEY
            )
        else:
            return
        self.decisions.upsert(
            changes_df.selectExpr("*", f"{source_watermark}L AS load"),
            batch_id=source_watermark,
        )

    def read(self) -> DataFrame:
        """Return each applicant's delay trend, probability and decision before and after the last refresh."""
        in_latest_batch = f"load = {self.decisions.last_batch_id()}"

        def build_before_after_exprs(name: str) -> dict[str, str]:
            before_col = f"{name}_before"
            after_col = f"{name}_after"
            return {
                before_col: f"IF({in_latest_batch}, {before_col}, {after_col})",
                after_col: after_col,
            }

        output_exprs = {
            "n_new_payments": f"IF({in_latest_batch}, n_new_payments, 0)",
            **build_before_after_exprs("delay_trend"),
            **build_before_after_exprs("probability"),
            "threshold": "threshold",
            **build_before_after_exprs("decision"),
            "decision_changed": f"{in_latest_batch} AND decision_before IS DISTINCT FROM decision_after",
        }
        return self.decisions.read().selectExpr(
            CLIENT_KEY, *alias_expressions(output_exprs)
        )

    def _score(self, applicants_df: DataFrame) -> DataFrame:
        summaries = self.store.load()
        trends_df = summaries["inst_agg"].selectExpr(
            CLIENT_KEY, "inst_delay_trend AS delay_trend"
        )
        scored_df = self._bundle.score(
            applicants_df, summaries, keep=[CLIENT_KEY]
        ).join(trends_df, CLIENT_KEY, "left")
        return scored_df.selectExpr(
            CLIENT_KEY,
            "threshold",
            *(f"{name} AS {name}_after" for name in _TRACKED_COLUMNS),
        )


def rescore_applicants(
    spark: SparkSession, input_dir: str, run_dir: str, output_dir: str
) -> DataFrame:
    """Refresh the stored decisions with the latest payments, without retraining."""
    table = IncrementalDecisions(spark, run_dir, output_dir)
    table.refresh(SourceCatalog(spark, input_dir))
    return table.read()
