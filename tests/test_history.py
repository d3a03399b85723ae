"""Tests for stored table merges: ordering, idempotency, partition rewrites and failure recovery."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, udf

from tests.support import (
    assert_tables_equal,
    get_file_mtimes,
    make_upstream_df,
    collect_sorted_rows,
    run_sql,
    inject_merge_failure,
    write_upstream_tables,
)
from wardmill.definitions import build_definition_sql
from wardmill.history import bridge, jobs
from wardmill.history.encounters import get_encounter_table, upsert_encounters
from wardmill.history.treatment_mart import IncrementalMart
from wardmill.marts.treatment import RAW_INPUTS
from wardmill.session import temporary_settings
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table, read_tables
from wardmill.sources.schemas import SCHEMAS
from wardmill.sources.sinks import overwrite

MARCH_END = date(2024, 3, 31)


def delivery(spark, load_day: int, years_by_encounter: dict[int, int | None]):
    rows = [
        dict(
            pat_enc_csn_id=n,
            contact_date=year and f"{year}-01-01",
            loaded_at=date(2024, 1, load_day),
        )
        for n, year in years_by_encounter.items()
    ]
    return make_upstream_df(spark, "encounters", *rows, *rows)


def get_years_by_encounter(table) -> dict[int, int | None]:
    return dict(collect_sorted_rows(table.read(), "pat_enc_csn_id", "year"))


def test_upsert_moves_rows_between_years_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = get_encounter_table(spark, f"{tmp_path}/table")
    upsert_encounters(table, delivery(spark, 2, {1: 2020, 2: 2021, 3: None}))
    unaffected_mtimes = get_file_mtimes(f"{table.path}/year=2021")
    upsert_encounters(table, delivery(spark, 3, {1: 2022, 3: 2022}))
    assert get_years_by_encounter(table) == {1: 2022, 2: 2021, 3: 2022}
    assert get_file_mtimes(f"{table.path}/year=2021") == unaffected_mtimes

    all_mtimes = get_file_mtimes(table.path)
    upsert_encounters(table, delivery(spark, 3, {1: 2022, 3: 2022}))
    upsert_encounters(table, delivery(spark, 1, {1: 1999, 2: 1999}))
    assert get_file_mtimes(table.path) == all_mtimes


def test_merge_failure_after_clearing_partitions_loses_no_data(spark, tmp_path):
    table = get_encounter_table(spark, f"{tmp_path}/table")
    upsert_encounters(table, delivery(spark, 1, {1: 2020, 2: 2020, 3: 2021}))
    with inject_merge_failure(), pytest.raises(OSError):
        upsert_encounters(table, delivery(spark, 2, {1: 2021}))
    assert table.read().isEmpty()
    upsert_encounters(table, delivery(spark, 2, {1: 2021}))
    assert collect_sorted_rows(table.read(), "pat_enc_csn_id", "year") == [
        (1, 2021),
        (2, 2020),
        (3, 2021),
    ]


def test_initial_load_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    table = get_encounter_table(spark, f"{tmp_path}/table")
    upsert_encounters(
        table, delivery(spark, 1, {1: 2020, 2: None}).where(count_rows_udf())
    )
    assert get_years_by_encounter(table) == {1: 2020, 2: None}
    assert rows_read.value == 4


def test_initial_load_handles_empty_input_nulls_and_failure(spark, tmp_path):
    table = get_encounter_table(spark, f"{tmp_path}/table")
    for years_by_encounter in ({}, {None: 2020}):
        upsert_encounters(table, delivery(spark, 1, years_by_encounter))
        assert table.read().isEmpty()
    with inject_merge_failure(), pytest.raises(OSError):
        upsert_encounters(table, delivery(spark, 2, {1: 2020, 2: None, None: 2020}))
    upsert_encounters(table, delivery(spark, 1, {1: 1999, 3: 2020}))
    assert collect_sorted_rows(table.read(), "pat_enc_csn_id", "year") == [
        (1, 2020),
        (2, None),
        (3, 2020),
    ]


@pytest.mark.parametrize(
    ("corrected", "join"), [(1, "BroadcastHash"), (2_000, "SortMerge")]
)
def test_upsert_shuffles_existing_rows_only_for_large_updates(
    spark, tmp_path, monkeypatch, corrected, join
):
    table = get_encounter_table(spark, f"{tmp_path}/table")
    plans = []
    upsert_encounters(table, delivery(spark, 1, dict.fromkeys(range(corrected), 2020)))

    def capture_plan_and_overwrite(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        overwrite(df, *args)

    monkeypatch.setattr(
        "wardmill.sources.stored_table.overwrite", capture_plan_and_overwrite
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        upsert_encounters(table, delivery(spark, 2, dict.fromkeys(range(2_000), 2021)))
    assert re.findall(r"(\w+)Join .*LeftAnti", plans[0]) == [join]
    assert collect_sorted_rows(table.read(), "pat_enc_csn_id", "year") == [
        (n, 2021) for n in range(2_000)
    ]


def test_incremental_snapshot_merges_match_full_rebuild(spark, awkward, tmp_path):
    snapshots_df = read_table(spark, awkward, "bridge_snapshots")
    table = bridge.get_history_table(spark, f"{tmp_path}/table")
    dates = bridge.get_snapshot_dates(snapshots_df)
    for load_date in dates:
        bridge.merge_snapshot(
            table, snapshots_df.where(col("loaded_at") == load_date), load_date
        )
    assert_tables_equal(
        table.read(), run_sql(awkward, build_definition_sql("bridge_status_history"))
    )

    mtimes = get_file_mtimes(table.path)
    for load_date in (dates[-1], dates[0]):
        bridge.merge_snapshot(
            table, snapshots_df.where(col("loaded_at") == load_date), load_date
        )
    assert get_file_mtimes(table.path) == mtimes


def test_late_arriving_row_rewrites_only_its_month_partition(spark, tmp_path):
    table = get_encounter_table(spark, f"{tmp_path}/table")
    rows = [
        dict(pat_enc_csn_id=n, contact_date=f"2020-0{1 + n % 3}-01") for n in range(9)
    ]
    upsert_encounters(table, make_upstream_df(spark, "encounters", *rows))
    before = {
        Path(path).name + str(mtime)
        for path, mtime in get_file_mtimes(table.path).items()
    }
    upsert_encounters(
        table,
        make_upstream_df(spark, "encounters", rows[1] | dict(loaded_at="2024-06-02")),
    )
    after = get_file_mtimes(table.path).items()
    (new_file,) = [
        Path(path)
        for path, mtime in after
        if Path(path).name + str(mtime) not in before
    ]
    assert new_file.parent == tmp_path / "table" / "year=2020" / "month=2"
    assert pq.read_metadata(new_file).num_rows == 3


@pytest.fixture(scope="module")
def deliveries(awkward, tmp_path_factory):
    """Write an initial batch (through March) and an incremental batch, each with all patients."""
    batch_dirs = []
    for is_initial in (True, False):
        tables = {
            name: pq.read_table(f"{awkward}/{name}.parquet").to_pylist()
            for name in SCHEMAS
        }
        for name in ("encounters", "medications"):
            tables[name] = [
                row
                for row in tables[name]
                if (row["loaded_at"] <= MARCH_END) == is_initial
            ]
        snapshots = tables["bridge_snapshots"]
        cutoff_date = sorted({row["loaded_at"] for row in snapshots})[1]
        tables["bridge_snapshots"] = [
            r for r in snapshots if (r["loaded_at"] <= cutoff_date) == is_initial
        ]
        batch_dirs.append(
            write_upstream_tables(tmp_path_factory.mktemp("delivery"), **tables)
        )
    return batch_dirs


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.encounter_upsert, "stored_encounter_states"),
        (jobs.bridge_status_history, "bridge_status_history"),
        (jobs.treatment_mart_incremental, "treatment_mart_changes"),
    ],
)
def test_incremental_run_requires_only_new_rows(
    spark, awkward, deliveries, tmp_path, job, definition
):
    job(spark, deliveries[0], str(tmp_path))
    expected = run_sql(awkward, build_definition_sql(definition))
    assert_tables_equal(job(spark, deliveries[1], str(tmp_path)), expected)


def test_incremental_mart_matches_full_rebuild_after_retry(
    spark, awkward, deliveries, tmp_path
):
    mart = IncrementalMart(spark, str(tmp_path))
    encounters_df, medications_df, patients_df, contacts_df = read_tables(
        spark, deliveries[0], *RAW_INPUTS
    )
    mart.update(
        encounters_df,
        medications_df,
        patients_df.where("pat_id > 'P2'"),
        contacts_df,
        RUN_DATE,
    )

    inputs = [*read_tables(spark, deliveries[1], *RAW_INPUTS), RUN_DATE]
    with inject_merge_failure(), pytest.raises(OSError):
        mart.update(*inputs)
    mart.update(*inputs)
    assert_tables_equal(
        mart.table.read(),
        run_sql(awkward, build_definition_sql("opioid_treatment_mart")),
    )

    mtimes = get_file_mtimes(mart.table.path)
    assert mart.update(*inputs).isEmpty()
    assert get_file_mtimes(mart.table.path) == mtimes
