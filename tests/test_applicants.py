"""Test that applicant upserts are idempotent and independent of batching and delivery order."""

import pytest

from creditloom.jobs.applicants import ApplicantTable
from tests.support import day, make_source_df

COLUMNS = "intake_id sk_id_curr submitted_at amt_credit"
EARLY_SUBMISSIONS = [(7, 1, day(1), 10.0), (1, 3, day(1), 30.0), (8, None, day(1), 1.0)]
LATE_SUBMISSIONS = [
    (2, 1, day(2), 11.0),
    (3, 1, day(2), None),
    (4, 3, day(3), 31.0),
    (8, None, day(1), 1.0),
]


@pytest.mark.parametrize(
    "deliveries",
    [
        [EARLY_SUBMISSIONS + LATE_SUBMISSIONS] * 2,
        [EARLY_SUBMISSIONS, LATE_SUBMISSIONS],
        [LATE_SUBMISSIONS, EARLY_SUBMISSIONS],
    ],
)
def test_merge_keeps_latest_application_per_client(spark, tmp_path, deliveries):
    initial_df = make_source_df(
        spark, "application_test", "sk_id_curr amt_credit", (1, 1.0), (2, 2.0)
    )
    for batch in deliveries:
        table = ApplicantTable(spark, str(tmp_path))
        table.start_from(initial_df)
        table.merge(make_source_df(spark, "application_intake", COLUMNS, *batch))

    current_df = table.applicants.read().select(
        "sk_id_curr", "intake_id", "amt_credit", "change_type"
    )
    assert sorted(current_df.collect()) == [
        (1, 3, None, "updated"),
        (2, None, 2.0, "kept"),
        (3, 4, 31.0, "inserted"),
    ]
    assert [row.intake_id for row in table.quarantine.read().collect()] == [8]
