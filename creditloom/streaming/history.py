"""History features updated incrementally from streams of payments and monthly status reports."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import bureau
from creditloom.features.installments import (
    INSTALLMENT_KEY,
    aggregate_payments_by_installment,
)
from creditloom.features.payments import DELAY_EXPR
from creditloom.features.recency import ROW_WINDOWS, get_latest_rows, trend_expr
from creditloom.operators.frames import aggregate_by
from creditloom.operators.horizons import Statistic, build_aggregate_exprs, over
from creditloom.operators.joins import recompute_keys
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import CLIENT_KEY, CREDIT_KEY
from creditloom.sources.scratch import cut_lineage, scratch_folder
from creditloom.sources.tables import BucketedTable, KeyedTable
from creditloom.streaming.job import StreamingJob


class InstallmentLedger(StreamingJob):
    """Maintains one row per installment, merging in late-arriving partial payments."""

    source = "installments_payments"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self._ledger = KeyedTable(spark, f"{output_dir}/installments", INSTALLMENT_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_payments_by_installment(stream_df, n_payments="count(*)")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._ledger.read()


class RecentPayments(StreamingJob):
    """Maintains each client's mean delay over the latest 3, 6 and 12 payments, and its trend.

    State lives in the output table, which stores the latest 12 payments alongside the features.
    Each micro-batch is reduced to 12 rows per client before the shuffle, which a per-key stateful
    function could not do for a skewed client key.
    """

    source = "installments_payments"
    output_mode = "append"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self._clients = BucketedTable(
            spark, f"{output_dir}/recent_payments", [CLIENT_KEY]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            CLIENT_KEY, "row_seq", "days_instalment", f"{DELAY_EXPR} AS delay"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = batch_df
        counts_df = batch_df.selectExpr(CLIENT_KEY, "1L AS n_seen")
        if self._clients.exists():
            existing_df = self._clients.look_up(batch_df)
            payments_df = existing_df.selectExpr(
                CLIENT_KEY, "inline(latest)"
            ).unionByName(payments_df)
            counts_df = existing_df.select(CLIENT_KEY, "n_seen").unionByName(counts_df)
        features_df = aggregate_by(
            get_latest_rows(payments_df, "days_instalment"),
            [CLIENT_KEY],
            {
                **build_aggregate_exprs(
                    over(ROW_WINDOWS, Statistic("inst_delay_mean", "mean", "delay"))
                ),
                "inst_is_late_sum_12m": "count_if(delay > 0)",
                "latest": "collect_list(struct(row_seq, days_instalment, delay))",
            },
        )
        updates_df = aggregate_by(
            counts_df, [CLIENT_KEY], {"n_seen": "sum(n_seen)"}
        ).join(features_df, CLIENT_KEY)
        self._clients.upsert(
            updates_df.selectExpr("*", trend_expr("inst_delay")), batch_id
        )

    def read(self) -> DataFrame:
        return self._clients.read().drop("latest")


class BureauArrears(StreamingJob):
    """Maintains each client's arrears at other lenders over the last 3, 6 and 12 months.

    The stream keeps running aggregates per credit. Clients are joined in afterwards from the static
    ``bureau`` table, and only those with changed credits are recomputed. The credit-to-client
    mapping is bucketed both by credit and by client, so a small micro-batch scans little of it.
    """

    source = "bureau_balance"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self._owners = BucketedTable(
            spark, scratch_folder(spark, "owners"), [CREDIT_KEY, CLIENT_KEY]
        )
        self._owned = BucketedTable(
            spark, scratch_folder(spark, "owned"), [CLIENT_KEY, CREDIT_KEY]
        )
        credit_owners_df = bureau.get_credit_owners(
            SourceCatalog(spark, input_dir)["bureau"]
        )
        self._owned.replace(self._owners.replace(credit_owners_df))
        self._credits = BucketedTable(
            spark, f"{output_dir}/credit_tallies", bureau.STATUS_AGG_KEY
        )
        self._clients = KeyedTable(spark, f"{output_dir}/outside_arrears", [CLIENT_KEY])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return bureau.preaggregate_statuses(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = cut_lineage(batch_df)
        self._credits.upsert(updates_df)
        affected_clients_df = self._owners.look_up(updates_df)
        client_credits_df = self._owned.around(affected_clients_df)
        self._clients.upsert(
            recompute_keys(
                client_credits_df, affected_clients_df, CLIENT_KEY, self._arrears
            )
        )

    def read(self) -> DataFrame:
        return self._clients.read()

    def _arrears(self, client_credits_df: DataFrame) -> DataFrame:
        return bureau.aggregate_arrears_by_client(
            self._credits.look_up(client_credits_df), client_credits_df
        )
