"""Tests for landing zone layout, incremental refreshes and resumable backfills."""

from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import (
    assert_tables_equal,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    write_upstream_tables,
)
from wardmill.definitions import build_definition_sql
from wardmill.ingest import jobs
from wardmill.ingest.landing import LandingZone
from wardmill.ingest.tables import DEATH_INDEX, GLOBAL_REGISTRY, get_source_tables
from wardmill.ingest.tables import SUBSTANCE_USE_REGISTRY as REGISTRY
from wardmill.settings import RUN_DATE
from wardmill.sources.delimited import TsvOverlayUpstream
from wardmill.sources.parquet import ParquetFolder

YESTERDAY = date(2024, 6, 29)


def make_encounter_source(folder: Path, *years: int) -> ParquetFolder:
    rows = [dict(pat_enc_csn_id=year, contact_date=f"{year}-01-01") for year in years]
    return ParquetFolder(write_upstream_tables(folder, encounters=rows))


def get_landed_years(zone: LandingZone) -> list[tuple]:
    return collect_sorted_rows(zone.read(REGISTRY, "encounters"), "year", "loaded_at")


@pytest.mark.parametrize(
    ("source", "table"), [("payroll", None), (REGISTRY, "providers")]
)
def test_ingest_rejects_unknown_source_or_table_before_writing(
    spark, empty, tmp_path, source, table
):
    zone = LandingZone(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown"):
        zone.ingest(ParquetFolder(empty), source, table, run_date=RUN_DATE)
    assert not list(tmp_path.iterdir())


def test_single_table_ingest_writes_snappy_parquet_without_mrns(
    spark, sample, tmp_path
):
    zone = LandingZone(spark, str(tmp_path))
    zone.ingest(ParquetFolder(sample), REGISTRY, "patients", run_date=RUN_DATE)
    files = list(tmp_path.rglob("*.parquet"))
    assert {path.parent for path in files} == {
        tmp_path / "substance_use_registry" / "patients"
    }
    for metadata in map(pq.read_metadata, files):
        assert "pat_mrn_id" not in metadata.schema.names
        assert metadata.row_group(0).column(0).compression == "SNAPPY"


def test_refresh_overwrites_only_current_year_even_with_empty_extract(spark, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/raw")
    initial_source = make_encounter_source(tmp_path / "first", 2023, 2024)
    zone.ingest(
        initial_source,
        REGISTRY,
        "encounters",
        run_date=YESTERDAY,
        current_year_only=False,
    )
    prior_year_path = f"{zone.path(REGISTRY, 'encounters')}/year=2023"
    mtimes = get_file_mtimes(prior_year_path)

    updated_source = make_encounter_source(tmp_path / "second", 2023, 2023, 2024, 2024)
    zone.ingest(updated_source, REGISTRY, "encounters", run_date=RUN_DATE)
    assert get_landed_years(zone) == [
        (2023, YESTERDAY),
        (2024, RUN_DATE),
        (2024, RUN_DATE),
    ]
    zone.ingest(
        make_encounter_source(tmp_path / "third"),
        REGISTRY,
        "encounters",
        run_date=RUN_DATE,
    )
    assert get_landed_years(zone) == [(2023, YESTERDAY)]
    assert get_file_mtimes(prior_year_path) == mtimes


def test_refresh_job_preserves_existing_prior_year_partitions(spark, awkward, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/raw")
    initial_load_date = date(2024, 1, 31)
    for raw_table in get_source_tables(REGISTRY):
        initial_source = ParquetFolder(awkward, delivered_by=initial_load_date)
        zone.ingest(
            initial_source,
            REGISTRY,
            raw_table.name,
            run_date=initial_load_date,
            current_year_only=False,
        )
    mtimes = get_file_mtimes(zone.path(REGISTRY, "encounters")).items()
    prior_year_mtimes = {
        (name, mtime) for name, mtime in mtimes if "year=2024" not in name
    }
    inventory = jobs.ingest_current_year_refresh(spark, awkward, str(tmp_path))
    assert_tables_equal(
        inventory, run_sql(awkward, build_definition_sql("refresh_inventory"))
    )
    assert prior_year_mtimes and prior_year_mtimes <= get_file_mtimes(tmp_path).items()


class TaskFailureSource(ParquetFolder):
    def read(self, spark, extract):
        df = super().read(spark, extract)
        if extract.table not in ("diagnoses", "encounters", "patients"):
            return df
        return df.where(assert_true(col("pat_id").isNull(), "a made-up error").isNull())


def test_task_failure_during_extract_preserves_landed_files(spark, awkward, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/raw")
    before = collect_sorted_rows(
        jobs.ingest_registry_backfill(spark, awkward, str(tmp_path), YESTERDAY)
    )
    failing_tables = ("diagnoses", "encounters", "patients")
    mtimes = [get_file_mtimes(zone.path(REGISTRY, table)) for table in failing_tables]

    failures = zone.refresh_each(TaskFailureSource(awkward), REGISTRY, RUN_DATE)
    assert failures.keys() == set(failing_tables) and "a made-up error" in str(
        failures["patients"]
    )
    assert [
        get_file_mtimes(zone.path(REGISTRY, table)) for table in failing_tables
    ] == mtimes
    after = [
        row if row[0] in failing_tables else row[:-1]
        for row in collect_sorted_rows(zone.inventory())
    ]
    assert after == [row if row[0] in failing_tables else row[:-1] for row in before]

    retry_report = jobs.ingest_keep_last_good_load(spark, awkward, str(tmp_path))
    assert collect_sorted_rows(retry_report.drop("loaded_at")) == [
        (*row[:-1], "refreshed") for row in before
    ]
    assert set(collect_sorted_rows(zone.read(REGISTRY, "patients"), "loaded_at")) == {
        (RUN_DATE,)
    }


def test_repair_overwrites_only_stale_years_and_is_idempotent(spark, tmp_path):
    def write_source(name: str, *rows: tuple) -> str:
        encounters = [
            dict(pat_enc_csn_id=1, contact_date=f"{y}-01-01", payor_name=p)
            for y, p in rows
        ]
        return write_upstream_tables(tmp_path / name, encounters=encounters)

    old_source = write_source(
        "old", (2012, "a"), (2013, "a"), (2014, None), (2015, "a")
    )
    new_source = write_source(
        "new", (2012, "a"), (2013, "a"), (2013, "a"), (2014, "null")
    )
    jobs.ingest_registry_backfill(spark, old_source, str(tmp_path), YESTERDAY)
    report = collect_sorted_rows(
        jobs.repair_stale_years(spark, new_source, str(tmp_path))
    )
    assert len(report) == 39
    assert report[:5] == [
        ("encounters", 2012, 0, 0, 1, YESTERDAY),
        ("encounters", 2013, 1, 0, 2, RUN_DATE),
        ("encounters", 2014, 1, 1, 1, RUN_DATE),
        ("encounters", 2015, 0, 1, 0, None),
        ("encounters", 2016, 0, 0, 0, None),
    ]
    mtimes = get_file_mtimes(tmp_path)
    rerun_report = jobs.repair_stale_years(spark, new_source, str(tmp_path))
    assert set(collect_sorted_rows(rerun_report, "missing_rows", "surplus_rows")) == {
        (0, 0)
    }
    assert get_file_mtimes(tmp_path) == mtimes


def test_second_backfill_overwrites_first(spark, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/raw")
    for run_date, years in ((YESTERDAY, [2013, 2014]), (RUN_DATE, [2011, 2014, 2025])):
        upstream = make_encounter_source(tmp_path / str(run_date), *years)
        zone.ingest(
            upstream, REGISTRY, "encounters", run_date=run_date, current_year_only=False
        )
    assert get_landed_years(zone) == [(2014, RUN_DATE)]


@dataclass(frozen=True)
class Unavailable2019Source(ParquetFolder):
    def read(self, spark, extract):
        if 2019 in (extract.years or ()):
            raise ConnectionError
        return super().read(spark, extract)


def test_interrupted_backfill_resumes_without_rewrites_or_duplicates(
    spark, awkward, tmp_path
):
    sequential_zone = LandingZone(spark, str(tmp_path), tables_at_once=1)
    with pytest.raises(ConnectionError):
        sequential_zone.ingest(
            Unavailable2019Source(awkward),
            REGISTRY,
            run_date=YESTERDAY,
            current_year_only=False,
        )
    completed_mtimes = get_file_mtimes(tmp_path)
    started_tables = {
        path.name for path in (tmp_path / "substance_use_registry").glob("[!_]*")
    }
    assert started_tables == {"bridge_enrollment", "diagnoses", "encounters"}
    partial_output = sequential_zone.read(REGISTRY, "encounters").drop("year").limit(3)
    partial_output.write.parquet(
        f"{sequential_zone.path(REGISTRY, 'encounters')}/year=2019"
    )

    zone = LandingZone(spark, str(tmp_path))
    zone.ingest(
        ParquetFolder(awkward), REGISTRY, run_date=RUN_DATE, current_year_only=False
    )
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    expected = run_sql(awkward, build_definition_sql("backfill_inventory"))
    assert_tables_equal(
        zone.inventory().drop("loaded_at"), expected.drop_columns("loaded_at")
    )


@pytest.mark.parametrize(
    ("source", "table", "definition"),
    [
        (DEATH_INDEX, "death_index_linkage", "death_links"),
        (GLOBAL_REGISTRY, "clinic_denominators", "clinic_denominators"),
    ],
)
def test_derived_tables_match_sql_definitions(
    spark, data_dir, tmp_path, source, table, definition
):
    zone = LandingZone(spark, str(tmp_path))
    zone.ingest(ParquetFolder(data_dir), source, table, run_date=RUN_DATE)
    assert_tables_equal(
        zone.read(source, table), run_sql(data_dir, build_definition_sql(definition))
    )


def test_death_linkage_breaks_ties_by_lowest_line_number(spark, tmp_path):
    manifest = tmp_path / "manifest.txt"
    manifest.write_text(
        "NDI_STATUS_CODE\tPAT_MRN_ID\tNDI_PROB_SCORE\tNDI_EXACT_MATCH\t"
        "NDI_YEAR_DEATH_FULL\tNDI_MONTH_DEATH\tNDI_DAY_DEATH\n"
        "1\t0000012\t80\tNA\t2020\t05\t2\n"
        "1\t12\t80\t*\t2021\t1\t1\n"
        "1\t12\t80\t*\t2019\t1\t1\n"
    )
    registry_dir = write_upstream_tables(
        tmp_path / "tables", patients=[dict(pat_id="a", pat_mrn_id=12)]
    )
    upstream = TsvOverlayUpstream(
        ParquetFolder(registry_dir), {"death_manifest": str(manifest)}
    )
    zone = LandingZone(spark, f"{tmp_path}/raw")
    zone.ingest(upstream, DEATH_INDEX, run_date=RUN_DATE)
    assert collect_sorted_rows(zone.read(DEATH_INDEX, "death_index_linkage")) == [
        ("a", "2020/05/2", "N", 80)
    ]
