"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import CreditloomError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FOLDER_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset, and then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not is_local_mode(spark):
                raise CreditloomError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or _temporary_folder())
        return sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="creditloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that later steps can reuse it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
