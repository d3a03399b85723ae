"""Tests for the end-to-end warehouse build, the CLI and the shared working directory."""

from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, count_column_scans, write_upstream_tables
from wardmill.cli import discover_batch_jobs
from wardmill.plans.warehouse import BuildFailed, Warehouse
from wardmill.quality.data_tests import ChecksFailed
from wardmill.quality.jobs import run_data_tests, source_freshness
from wardmill.session import shared_folder, work_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import ParquetFolder
from wardmill.sources.sinks import replace_table


class UnavailableMedicationsSource(ParquetFolder):
    def read(self, spark, extract):
        if extract.table == "medications":
            raise ConnectionError
        return super().read(spark, extract)


def test_source_failure_skips_only_downstream_tables_and_rerun_recovers(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", database="mended")
    with pytest.raises(BuildFailed) as exc_info:
        warehouse.build(UnavailableMedicationsSource(awkward), RUN_DATE)
    assert list(exc_info.value.errors) == ["land_medications"]
    assert sorted(exc_info.value.skipped) == [
        "opioid_treatment_mart",
        "stage_medication_orders",
    ]
    assert len(warehouse.built) == 12
    assert spark.read.parquet(f"{warehouse.root}/reports/data_tests").count() == 5

    single_row_dir = write_upstream_tables(
        tmp_path / "tables",
        encounters=[dict(pat_enc_csn_id=1, contact_date="2015-01-01")],
    )
    assert warehouse.build(ParquetFolder(single_row_dir), RUN_DATE).passed
    assert (
        len(spark.sql("SHOW TABLES IN mended").where("NOT isTemporary").collect()) == 15
    )
    for name in ("land_encounters", "stage_encounters"):
        assert collect_sorted_rows(
            spark.table(f"mended.{name}"), "pat_enc_csn_id", "year"
        ) == [(1, 2015)]
    assert collect_sorted_rows(spark.table("mended.clinic_patient_cube")) == [
        (None, None, None, 0)
    ]


def test_mart_rescans_staged_visits_only_for_detail_columns(spark, awkward, tmp_path):
    with patch("wardmill.plans.warehouse.replace_table", wraps=replace_table) as spy:
        Warehouse(spark, str(tmp_path), "scanned").build(
            ParquetFolder(awkward), RUN_DATE
        )
    (mart,) = [
        call.args[0] for call in spy.call_args_list if call.args[1].endswith("_mart")
    ]
    assert count_column_scans(mart, "appt_time") == 2
    assert (
        count_column_scans(mart, "emer_adm_date")
        == count_column_scans(mart, "hosp_disch_time")
        == 1
    )
    assert (
        count_column_scans(mart, "atc_code") == count_column_scans(mart, "visit") == 0
    )


@pytest.mark.parametrize("check", [run_data_tests, source_freshness])
def test_strict_check_saves_report_before_raising(spark, awkward, tmp_path, check):
    with pytest.raises(ChecksFailed):
        check(spark, awkward, str(tmp_path), strict=True)
    (report_path,) = tmp_path.iterdir()
    assert spark.read.parquet(str(report_path)).count() >= 5


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark, "a")
    second = work_folder(spark, "a")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
