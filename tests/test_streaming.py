"""Tests that streams match batch results across file splits, restarts and micro-batch replays."""

import os
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.errors import InputError
from creditloom.plans import history_sql, streams, streams_sql
from creditloom.sources import tables
from creditloom.streaming.applications import DailyDecisions
from creditloom.streaming.history import (
    InstallmentLedger,
    BureauArrears,
    RecentPayments,
)
from creditloom.streaming.job import StreamingJob
from creditloom.streaming.uploads import UploadIntake
from tests.support import (
    assert_same_rows,
    read_table,
    collect_records,
    run_sql,
    write_tables,
)
from tests.upload_rules import read_upload

SQL_BY_JOB = {
    InstallmentLedger: history_sql.INSTALLMENT_LEDGER,
    RecentPayments: streams_sql.RECENT_PAYMENT_DELAYS,
    BureauArrears: history_sql.BUREAU_BALANCE_FEATURES,
    DailyDecisions: streams_sql.DAILY_DECISIONS,
}


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    """Reduce the bucket size so that small test tables are bucketed like large ones."""
    monkeypatch.setattr(tables, "BUCKET_BYTES", 8000)


def run_with_crash_and_late_data(
    spark, job_cls: type[StreamingJob], feed: pa.Table, base_dir: Path
) -> StreamingJob:
    """Stream a feed as three files, the last one backdated, and return the restarted job.

    The first run fails after writing the second file's output but before committing the batch.
    """

    class FailingJob(job_cls):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

    chunk_size = len(feed) // 3
    landing_dir = base_dir / f"{job_cls.source}.parquet"
    job_args = (spark, str(base_dir), str(base_dir / "out"))
    write_tables(
        landing_dir, first=feed[:chunk_size], second=feed[chunk_size : 2 * chunk_size]
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        FailingJob(*job_args).catch_up(files_per_batch=1)
    write_tables(landing_dir, third=feed[2 * chunk_size :])
    os.utime(landing_dir / "third.parquet", (1, 1))
    restarted_job = job_cls(*job_args)
    restarted_job.catch_up(files_per_batch=1)
    return restarted_job


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_output_is_exactly_once_after_restart(spark, messy_dir, tmp_path, job):
    write_tables(tmp_path, bureau=read_table(messy_dir, "bureau"))
    finished_job = run_with_crash_and_late_data(
        spark, job, read_table(messy_dir, job.source), tmp_path
    )
    assert_same_rows(finished_job.read(), run_sql(messy_dir, SQL_BY_JOB[job]))


def test_daily_decisions_use_utc_regardless_of_session_time_zone(
    spark, small_dir, configure
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_same_rows(
        streams.stream_daily_decisions(spark, small_dir),
        run_sql(small_dir, streams_sql.DAILY_DECISIONS),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_resent_uploads_are_deduplicated(spark, messy_dir, tmp_path):
    originals = read_table(messy_dir, "application_uploads")
    duplicates = originals.set_column(
        0, "upload_id", pc.negate(originals["upload_id"])
    )[:40]
    feed = pa.concat_tables([originals, duplicates.cast(originals.schema)])
    job = run_with_crash_and_late_data(spark, UploadIntake, feed, tmp_path)

    upload_ids_by_file = defaultdict(list)
    for upload in collect_records(feed):
        upload_ids_by_file[upload["file_name"], upload["csv_text"]].append(
            upload["upload_id"]
        )
    expected = []
    for (file_name, csv_text), ids in upload_ids_by_file.items():
        status, rows = read_upload(csv_text)
        expected.append(
            (min(ids), file_name, len(ids), status, len(rows) * (status == "accepted"))
        )
    assert sorted(job.read().collect()) == sorted(expected)
    assert job.quarantine.read().count() == sum(
        row[3] != "accepted" for row in expected
    )


def test_source_may_be_empty_but_must_exist_with_required_columns(spark, tmp_path):
    job = InstallmentLedger(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(InputError, match="missing"):
        job.catch_up()
    (tmp_path / "installments_payments.parquet").mkdir()
    assert job.catch_up().collect() == []
    write_tables(
        tmp_path / "installments_payments.parquet", first=pa.table({"row_seq": [1]})
    )
    with pytest.raises(InputError, match="lacks required columns"):
        job.catch_up()
