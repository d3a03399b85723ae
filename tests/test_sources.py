"""Tests for reading text files, year partitions with schema drift and a database."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import collect_sorted_rows
from wardmill.ingest import tables
from wardmill.sources.delimited import read_tsv
from wardmill.sources.parquet import ParquetFolder, read_table
from wardmill.sources.schemas import INTEGER, SCHEMAS, TEXT, TIME, schema_of
from wardmill.sources.visit_files import import_visit_lines, read_lines
from wardmill.sources.year_folders import read_year_folders

ID_NAME_SCHEMA = schema_of(id=INTEGER, name=TEXT)


def test_read_tsv_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "list.txt"
    path.write_text(
        'NAME\tOTHER\tID\r\n x \t1\t007\r\nNA\t2\t-8\r\n"a\t""b"""\t3\tNULL\r\n'
    )
    assert collect_sorted_rows(read_tsv(spark, str(path), ID_NAME_SCHEMA)) == [
        (None, 'a\t"b"'),
        (-8, None),
        (7, " x "),
    ]


@pytest.mark.parametrize("cell", ["", "NA", "12x", "1.5"])
def test_read_tsv_raises_on_missing_or_malformed_required_value(spark, tmp_path, cell):
    path = tmp_path / "list.txt"
    path.write_text(f"ID\tNAME\n1\ta\n{cell}\tb\n")
    with pytest.raises(SparkRuntimeException, match="missing or of the wrong type: id"):
        read_tsv(spark, str(path), ID_NAME_SCHEMA, required=["id"]).where(
            "name = 'a'"
        ).collect()


def test_read_tsv_rejects_header_with_missing_column(spark, tmp_path):
    path = tmp_path / "list.txt"
    path.write_text("ID\n1\n")
    with pytest.raises(ValueError, match="name"):
        read_tsv(spark, str(path), ID_NAME_SCHEMA)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for name, line_count in (("long.txt", 400), ("short.txt", 3)):
        (tmp_path / name).write_text(
            "ID\n" + "".join(f"{n}\n" for n in range(2, line_count + 1))
        )

    lines = collect_sorted_rows(
        read_lines(session, str(tmp_path)), "line_no", "line_text"
    )
    assert len(lines) == 403
    assert all(
        text == ("ID" if line_no == 1 else str(line_no)) for line_no, text in lines
    )
    df = read_tsv(
        session, str(tmp_path / "long.txt"), schema_of(line_no=INTEGER, id=INTEGER)
    )
    assert collect_sorted_rows(df) == [
        (line_no, line_no + 1) for line_no in range(1, 400)
    ]


def test_invalid_visit_lines_are_quarantined_with_raw_text(spark, tmp_path):
    header = "\t".join(
        name.upper() for name in reversed(SCHEMAS["clinic_visits"].names)
    )
    valid_line = "0\t1\t\tNA\tA\tday\t7\tp"
    invalid_line = "0\tyes\t0\t0\tA\tday\t7\tp"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        f"{header}\r\n{valid_line}\r\n\r\n{invalid_line}\nshort\n"
    )
    (input_dir / "b.txt").write_text("PAT_ID\np\n")

    import_visit_lines(read_lines(spark, str(input_dir)), str(tmp_path))
    visits = spark.read.parquet(f"{tmp_path}/visits").drop("file_name")
    assert collect_sorted_rows(visits) == [(2, "p", 7, "day", "A", None, None, 1, 0)]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine, "line_no", "reject_reason", "line_text") == [
        (2, "bad_header", "p"),
        (4, "bad_integer", invalid_line),
        (5, "bad_width", "short"),
    ]


def test_read_year_folders_handles_schema_drift(spark, tmp_path):
    # 02:30 on this date falls in the daylight saving gap of the session time zone.
    dst_gap_time = datetime(2021, 3, 14, 2, 30, 0, 123456)
    pre_epoch_time = datetime(1960, 1, 1, 0, 0, 0, 1)
    partitions = {
        "YEAR=2015": {
            "time": pa.array([dst_gap_time, pre_epoch_time], pa.timestamp("ns")),
            "id": [1, 2],
        },
        "YEAR=2016": {
            "ID": [3.0, float("nan")],
            "NAME": pa.nulls(2),
            "TIME": pa.nulls(2),
        },
        "year=2017": {
            "time": pa.array([dst_gap_time], pa.timestamp("us", "UTC")),
            "year": [0],
            "id": [4],
        },
        "year=2018": {"name": ["x"], "time": pa.nulls(1, pa.float64()), "id": [5]},
    }
    for name, columns in partitions.items():
        (tmp_path / name).mkdir()
        pq.write_table(pa.table(columns), tmp_path / name / "scores")
    (tmp_path / "YEAR=2019").mkdir()
    (tmp_path / "notes.txt").write_text("not a year")
    schema = schema_of(id=INTEGER, name=TEXT, time=TIME)
    assert collect_sorted_rows(read_year_folders(spark, str(tmp_path), schema)) == [
        (None, None, None, 2016),
        (1, None, dst_gap_time, 2015),
        (2, None, pre_epoch_time, 2015),
        (3, None, None, 2016),
        (4, None, dst_gap_time, 2017),
        (5, "x", None, 2018),
    ]

    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"

    # Corrupt a file to verify partition pruning: unrequested years must not be opened.
    (tmp_path / "YEAR=2015" / "scores").write_text("damaged")
    pruned = read_year_folders(spark, str(tmp_path), schema, years=[2018, 2030])
    assert collect_sorted_rows(pruned, "id") == [(5,)]


@pytest.mark.parametrize("ids", [[2], [2.0]], ids=["types agree", "types conflict"])
def test_read_year_folders_merges_schemas_within_partition(spark, tmp_path, ids):
    (tmp_path / "year=2020").mkdir()
    pq.write_table(pa.table({"id": [1]}), tmp_path / "year=2020" / "first")
    pq.write_table(
        pa.table({"NAME": ["x"], "ID": ids}), tmp_path / "year=2020" / "second"
    )
    df = read_year_folders(spark, str(tmp_path), ID_NAME_SCHEMA)
    assert collect_sorted_rows(df) == [(1, None, 2020), (2, "x", 2020)]


def test_year_and_measure_filters_are_pushed_down_to_parquet_scan(
    spark, sample, capsys
):
    ParquetFolder(sample).read(spark, tables.FLOWSHEETS.extract([2024])).explain(
        "formatted"
    )
    (pushed_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert "GreaterThanOrEqual(recorded_time" in pushed_filters
    assert "In(flo_meas_id" in pushed_filters
