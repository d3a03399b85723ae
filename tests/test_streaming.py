"""Streaming job output matches its SQL definition regardless of batching and restarts."""

import random
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    inject_merge_failure,
)
from wardmill.definitions import build_definition_sql
from wardmill.sources.stored_table import StoredTable
from wardmill.streaming.bridge import BridgeCurrentStatus
from wardmill.streaming.emergency import EmergencyDailyCounts, EmergencyOrderMatch
from wardmill.streaming.feeds import read_feed
from wardmill.streaming.landing import EncounterLanding
from wardmill.streaming.withdrawal import WithdrawalAlerts, WithdrawalSessions

DEFINITIONS = {
    EncounterLanding: "routed_encounter_states",
    EmergencyOrderMatch: "emergency_order_matches",
    EmergencyDailyCounts: "emergency_daily_counts",
    BridgeCurrentStatus: "bridge_current_status",
    WithdrawalSessions: "withdrawal_sessions",
    WithdrawalAlerts: "withdrawal_alerts",
}
APPEND_ONLY_JOBS = (EncounterLanding, EmergencyOrderMatch)


class StreamingJobHarness:
    """Runs a streaming job against one input directory per source table."""

    def __init__(self, spark, job_type, base_dir: Path):
        self.job = job_type(spark, f"{base_dir}/output")
        self.inboxes = {table: base_dir / table for table in job_type.feeds}
        for input_dir in self.inboxes.values():
            input_dir.mkdir()

    def deliver(self, table: str, rows: list[dict]) -> None:
        input_dir = self.inboxes[table]
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash right after writing a batch."""
        commits_dir = Path(self.job.output_dir, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run(self):
        streams = [
            read_feed(self.job.spark, str(input_dir), table, files_per_batch=1)
            for table, input_dir in self.inboxes.items()
        ]
        self.job.start(*streams).awaitTermination()
        return self.job.result()


@pytest.mark.parametrize("job_type", DEFINITIONS)
def test_output_matches_sql_after_out_of_order_batches_and_restarts(
    spark, awkward, tmp_path, job_type
):
    harness = StreamingJobHarness(spark, job_type, tmp_path)
    tables = {
        t: pq.read_table(f"{awkward}/{t}.parquet").to_pylist() for t in job_type.feeds
    }
    for table, rows in tables.items():
        random.Random(7).shuffle(rows)
        harness.deliver(table, rows[0::3])
    harness.run()
    harness.forget_last_commit()
    for table, rows in tables.items():
        harness.deliver(table, rows[1::3])
        harness.deliver(table, [])
        harness.deliver(table, rows[2::3])
    if job_type not in APPEND_ONLY_JOBS:
        with inject_merge_failure(), pytest.raises(StreamingQueryException):
            harness.run()
    expected = run_sql(awkward, build_definition_sql(DEFINITIONS[job_type]))
    assert_tables_equal(harness.run().select(*expected.column_names), expected)


def score(recorded_time: str, value: int) -> dict:
    ids = dict(pat_id="a", pat_enc_csn_id=1, flo_meas_id=907040)
    return dict(**ids, recorded_time=recorded_time, meas_value=str(value))


def test_late_score_merges_sessions_across_year_boundary(spark, tmp_path):
    harness = StreamingJobHarness(spark, WithdrawalSessions, tmp_path)
    harness.deliver(
        "flowsheets", [score("2020-12-31 20:00", 3), score("2021-01-01 04:00", 9)]
    )
    assert collect_sorted_rows(harness.run(), "score_count") == [(1,), (1,)]
    harness.deliver("flowsheets", [score("2021-01-01 01:00", 1)])
    assert collect_sorted_rows(harness.run()) == [
        ("a", 907040, datetime(2020, 12, 31, 20), datetime(2021, 1, 1, 4), 3, 9, 1)
    ]


def test_late_reading_retracts_alert_across_year_boundary(spark, tmp_path):
    harness = StreamingJobHarness(spark, WithdrawalAlerts, tmp_path)
    harness.deliver(
        "flowsheets", [score("2020-12-31 20:00", 3), score("2021-01-01 08:00", 8)]
    )
    assert collect_sorted_rows(harness.run(), "score", "previous_score") == [(8, 3)]
    harness.deliver("flowsheets", [score("2020-12-31 23:00", 6)])
    assert harness.run().isEmpty()


def test_alert_partition_count_scales_with_reading_count(spark, tmp_path, monkeypatch):
    original_merge = StoredTable.merge
    partition_counts = []

    def merge_spy(table, remove, add):
        partition_counts.append(add.rdd.getNumPartitions())
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        original_merge(table, remove, add)

    monkeypatch.setattr(StoredTable, "merge", merge_spy)
    monkeypatch.setattr("wardmill.streaming.feeds.ROWS_PER_TASK", 10, raising=False)
    harness = StreamingJobHarness(spark, WithdrawalAlerts, tmp_path)
    rising_scores = [score("2021-01-05 08:00", 3), score("2021-01-05 10:00", 8)]
    readings = [
        row | dict(pat_enc_csn_id=n) for n in range(60) for row in rising_scores
    ]
    harness.deliver("flowsheets", readings)
    assert collect_sorted_rows(harness.run(), "pat_enc_csn_id") == [
        (n,) for n in range(60)
    ]
    harness.deliver(
        "flowsheets", [score("2021-01-05 09:00", 6) | dict(pat_enc_csn_id=0)]
    )
    assert collect_sorted_rows(harness.run(), "pat_enc_csn_id") == [
        (n,) for n in range(1, 60)
    ]
    assert partition_counts == [12, 13]


def test_correction_retracts_visit_and_removes_empty_daily_count(spark, tmp_path):
    harness = StreamingJobHarness(spark, EmergencyDailyCounts, tmp_path)
    visit = dict(
        pat_enc_csn_id=1, emer_adm_date="2024-01-01", rsn_for_visit_list="OverDose"
    )
    harness.deliver("encounters", [visit | dict(loaded_at="2024-01-02")])
    assert collect_sorted_rows(harness.run()) == [(date(2024, 1, 1), 1, 1, 0)]
    harness.deliver("encounters", [dict(pat_enc_csn_id=1, loaded_at="2024-01-03")])
    assert harness.run().isEmpty()


def test_quarantines_invalid_dates_and_releases_encounters_once_in_range(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, EncounterLanding, tmp_path)
    contact_dates = ["2024-12-31 23:59", "2025-01-01", None]
    harness.deliver(
        "encounters",
        [
            dict(pat_enc_csn_id=n, contact_date=day)
            for n, day in enumerate(contact_dates)
        ],
    )
    harness.run()
    assert collect_sorted_rows(harness.job.landed(), "pat_enc_csn_id", "year") == [
        (0, 2024)
    ]
    quarantined = collect_sorted_rows(
        harness.job.quarantined(), "pat_enc_csn_id", "destination"
    )
    assert quarantined == [(1, "out_of_range"), (2, "undated")]

    harness.forget_last_commit()
    harness.job = replace(harness.job, today=lambda: date(2025, 1, 1))
    harness.deliver("encounters", [dict(pat_enc_csn_id=3, contact_date="2025-01-01")])
    harness.run()
    landed = collect_sorted_rows(harness.job.landed(), "pat_enc_csn_id", "year")
    assert landed == [(0, 2024), (1, 2025), (3, 2025)]
    assert collect_sorted_rows(harness.job.quarantined(), "pat_enc_csn_id") == [(2,)]
