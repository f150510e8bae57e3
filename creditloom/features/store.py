"""The six per-client history summaries and the feature store that serves them for scoring."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import bureau, contracts, payments, snapshots
from creditloom.operators.frames import create_local_df
from creditloom.parallel import map_concurrently
from creditloom.sources import files
from creditloom.sources.schemas import CLIENT_KEY, SCHEMAS
from creditloom.sources.tables import KeyedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SummarySpec:
    """The feature prefix, build function and source tables of a per-client history summary."""

    prefix: str
    build: Callable[..., DataFrame]
    sources: tuple[str, ...]


SUMMARIES = {
    "bureau_agg": SummarySpec("bureau", bureau.summarise_credits, ("bureau",)),
    "bb_agg": SummarySpec("bb", bureau.summarise_arrears, ("bureau_balance", "bureau")),
    "prev_agg": SummarySpec(
        "prev", contracts.summarise_previous, ("previous_application",)
    ),
    "inst_agg": SummarySpec(
        "inst", payments.summarise_payments, ("installments_payments",)
    ),
    "pos_agg": SummarySpec("pos", snapshots.summarise_loans, ("pos_cash_balance",)),
    "cc_agg": SummarySpec("cc", snapshots.summarise_cards, ("credit_card_balance",)),
}
HISTORY_PREFIXES = tuple(spec.prefix for spec in SUMMARIES.values())


def get_history_prefix(feature_name: str) -> str | None:
    """Return the feature's history summary prefix, or None for an application feature."""
    prefix = feature_name.partition("_")[0]
    return prefix if prefix in HISTORY_PREFIXES else None


def summarise_history(
    sources: Mapping[str, DataFrame], summary_names: Iterable[str] = tuple(SUMMARIES)
) -> dict[str, DataFrame]:
    """Compute the requested summaries from the source tables."""
    return {
        name: SUMMARIES[name].build(
            *(sources[table] for table in SUMMARIES[name].sources)
        )
        for name in summary_names
    }


class FeatureStore:
    """A directory with one table per summary, stored as Parquet, ``csv`` or ``csv.gz``."""

    def __init__(
        self, spark: SparkSession, store_dir: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self._tables = {
            name: KeyedTable(spark, f"{store_dir}/{name}", [CLIENT_KEY], file_format)
            for name in SUMMARIES
        }

    def unsaved(self) -> list[str]:
        """Return the names of summaries that have no committed table yet."""
        return [name for name, table in self._tables.items() if not table.exists()]

    def save(self, summaries: Mapping[str, DataFrame]) -> None:
        """Write the summaries concurrently, overwriting their existing tables."""
        map_concurrently(
            self.spark,
            lambda name: self._tables[name].replace(summaries[name]),
            summaries,
        )

    def update(self, name: str, updates_df: DataFrame) -> None:
        """Atomically upsert client rows into one summary table."""
        self._tables[name].upsert(updates_df)

    def load(self) -> dict[str, DataFrame]:
        """Load all six summaries with their column types.

        A missing table yields an empty DataFrame, so scoring continues with null features.
        An incomplete or corrupt table raises an error.
        """
        return {name: self._load(name) for name in SUMMARIES}

    def _load(self, name: str) -> DataFrame:
        table, spec = self._tables[name], SUMMARIES[name]
        if files.exists(self.spark, table.folder):
            return table.read()
        log.warning("%s is absent; its features will be null.", table.folder)
        empty_dfs = (
            create_local_df(self.spark, [], SCHEMAS[source].ddl)
            for source in spec.sources
        )
        return spec.build(*empty_dfs)
