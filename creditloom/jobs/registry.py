"""Registry of training runs, keyed by input tables and settings so that models can be reused."""

import hashlib
from collections.abc import Iterator, Sequence

from creditloom.jobs.baseline import BaselineRun, train_baseline
from creditloom.jobs.training_run import TrainingRun
from creditloom.models.boosting import BoostingSettings
from creditloom.sources import files
from creditloom.sources.catalog import SourceCatalog
from creditloom.sources.schemas import TRAINING_TABLES
from creditloom.sources.versions import VersionedFolder

_BASELINE_TABLES = ("application_train", "installments_payments")


class RunRegistry:
    """Registry of risk model and baseline runs for one source directory."""

    def __init__(self, sources: SourceCatalog, registry_dir: str):
        self._spark = sources.spark
        self._sources = sources
        self._folder = registry_dir

    def new_run(self, settings: BoostingSettings) -> TrainingRun:
        """Return a new risk model run without starting it."""
        return TrainingRun(
            self._spark, self._shelf(TRAINING_TABLES, settings).next_path()
        )

    def finished_run(self, settings: BoostingSettings) -> TrainingRun:
        """Return the latest completed run for these inputs and settings, training one if needed."""
        for path in self._newest_first(TRAINING_TABLES, settings):
            if (run := TrainingRun(self._spark, path)).is_finished():
                return run
        run = self.new_run(settings)
        run.train(self._sources, settings)
        return run

    def new_baseline(self, settings: BoostingSettings) -> BaselineRun:
        """Return a new baseline run without starting it."""
        return BaselineRun(
            self._spark, self._shelf(_BASELINE_TABLES, settings).next_path()
        )

    def finished_baseline(self, settings: BoostingSettings) -> BaselineRun:
        """Return the latest completed baseline for these inputs and settings, training one if needed."""
        for path in self._newest_first(_BASELINE_TABLES, settings):
            if (run := BaselineRun(self._spark, path)).is_finished():
                return run
        run = self.new_baseline(settings)
        train_baseline(self._spark, self._sources.folder, run.folder, settings)
        return run

    def _shelf(
        self, tables: Sequence[str], settings: BoostingSettings
    ) -> VersionedFolder:
        existing_tables = [name for name in tables if name in self._sources]
        run_signature = repr(
            (tables, self._sources.signatures(existing_tables), settings)
        )
        fingerprint = hashlib.sha256(run_signature.encode()).hexdigest()[:16]
        return VersionedFolder(self._spark, f"{self._folder}/{fingerprint}")

    def _newest_first(
        self, tables: Sequence[str], settings: BoostingSettings
    ) -> Iterator[str]:
        runs_dir = self._shelf(tables, settings).folder
        return (
            f"{runs_dir}/{name}"
            for name in reversed(files.list_names(self._spark, runs_dir))
        )
