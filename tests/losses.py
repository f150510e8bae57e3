"""Simulate executor loss in a local Spark session."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


def run_with_executor_loss[T](
    spark: SparkSession, action: Callable[[], T], every: int = 2
) -> T:
    """Run `action`, simulating the loss of all shuffle files at intervals of `every` jobs.

    The DAG scheduler receives the event that a cluster sends when a worker is lost. Tasks that
    still need the shuffle files fail, and the stages that wrote them are recomputed.
    """
    sc = spark.sparkContext._jsc.sc()
    done = threading.Event()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_losses() -> int:
        n_losses = 0
        next_loss_job = scheduler.numTotalJobs() + every
        while not done.wait(_POLL_SECONDS):
            if (n_jobs := scheduler.numTotalJobs()) >= next_loss_job:
                scheduler.workerRemoved("worker", host, "lost for a test")
                n_losses = n_losses + 1
                next_loss_job = n_jobs + every
        return n_losses

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_worker_losses)
        try:
            result = action()
        finally:
            done.set()
    assert loss_count_future.result() > 0, "The work ended before any machine was lost."
    return result
