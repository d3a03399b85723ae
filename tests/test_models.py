"""Tests for staging models, marts, linkage and quality checks against hand-computed results."""

import re
from datetime import date, datetime

from tests.support import (
    assert_tables_equal,
    make_upstream_df,
    collect_sorted_rows,
    run_sql,
    count_column_scans,
    write_upstream_tables,
)
from wardmill.definitions import build_definition_sql
from wardmill.ingest.denominators import clinic_denominators
from wardmill.linkage.deaths import LINKAGE_INPUTS, link_deaths
from wardmill.marts import jobs as marts
from wardmill.marts.treatment import RAW_INPUTS, build_mart_from_raw, treatment_mart
from wardmill.quality.data_tests import ColumnTest, failure_report, freshness_report
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table
from wardmill.staging import models


def test_diagnoses_are_tagged_by_code_and_description(spark):
    cases = [
        ("F10.20, F11.20", "x"),
        ("F15.10", "methamphetamine use"),
        ("F15.10, F19.10", None),
        ("F19.10, T.40", "heroin use"),
        ("F19.10, T40.2X1A", "Heroin use"),
        (None, "fentanyl"),
    ]
    rows = [
        dict(
            pat_enc_csn_id=n,
            contact_date="2020-01-01",
            current_icd10_list=codes,
            dx_name=name,
        )
        for n, (codes, name) in enumerate(cases)
    ]
    undated_row = dict(pat_enc_csn_id=9, current_icd10_list="F10.10")
    staged = models.stage_diagnoses(
        make_upstream_df(spark, "diagnoses", *rows, undated_row)
    )
    assert collect_sorted_rows(
        staged, "pat_enc_csn_id", "substance_type", "overdose_yn"
    ) == [
        (0, "alcohol", "n"),
        (0, "opioid", "n"),
        (1, "methamphetamine", "n"),
        (3, "opioid", "y"),
        (4, "other_psychoactive", "n"),
        (5, "opioid", "n"),
    ]


def test_stage_patients_derives_calendar_age_and_demographic_groups(spark):
    patients = make_upstream_df(
        spark,
        "patients",
        dict(pat_id="a", birth_date="2000-12-31", patient_race="caucasian, other"),
        dict(pat_id="b", pat_sex="", language_nm="French", marital_status_nm="Widowed"),
        dict(pat_id="c", patient_race="caucasian", marital_status_nm="Windowed"),
    )
    assert collect_sorted_rows(models.stage_patients(patients, date(2001, 1, 1))) == [
        ("a", date(2000, 12, 31), 1, "unknown", "nh other", "unknown", "unknown"),
        ("b", None, None, "", "unknown", "other", "unknown"),
        ("c", None, None, "unknown", "nh white", "unknown", "single"),
    ]


def test_encounter_rules_are_case_sensitive_unless_relaxed(spark):
    encounters = make_upstream_df(
        spark,
        "encounters",
        dict(
            pat_enc_csn_id=1,
            department_name="orla m venn chc",
            payor_name="county jail",
        ),
        dict(pat_enc_csn_id=2, product_type_nm="MEDICARE", payor_name="county jail"),
        dict(pat_enc_csn_id=3, department_name="MAGNOLIA", product_type_nm="SELF-PAY"),
    )
    columns = ("pat_enc_csn_id", "pcmh_parent", "insurance_class")
    common_rows = [(1, "orla venn", "inmate"), (2, None, "medicare")]
    assert collect_sorted_rows(models.stage_encounters(encounters), *columns) == [
        *common_rows,
        (3, None, "unknown"),
    ]
    relaxed = models.stage_encounters(encounters, relaxed=True)
    assert collect_sorted_rows(relaxed, *columns) == [
        *common_rows,
        (3, "magnolia", "self-pay"),
    ]


def test_staging_needs_no_shuffle(spark, sample, capsys):
    models.stage_patients(read_table(spark, sample, "patients"), RUN_DATE).explain()
    models.stage_encounters(read_table(spark, sample, "encounters")).explain()
    models.stage_diagnoses(read_table(spark, sample, "diagnoses")).explain()
    models.stage_medication_orders(read_table(spark, sample, "medications")).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_mart_windows_exclude_free_text_columns(spark, sample, capsys):
    tables = [read_table(spark, sample, name) for name in RAW_INPUTS]
    build_mart_from_raw(*tables, RUN_DATE).explain("formatted")
    plan = capsys.readouterr().out
    window_nodes = [
        node
        for node in plan.split("\n\n")
        if node.partition("\n")[0].endswith(") Window")
    ]
    assert len(window_nodes) == 2
    assert not re.search(r"rsn|\b(visit|state)#", "".join(window_nodes))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_mart_joins_latest_strictly_earlier_visit_and_order(spark):
    def make_visit(encounter_id, admitted_at, **fields):
        return dict(
            pat_id="a", pat_enc_csn_id=encounter_id, emer_adm_date=admitted_at, **fields
        )

    def make_appointment(encounter_id, time, **fields):
        clinic_fields = dict(department_name="START", appt_time=time)
        return dict(pat_id="a", pat_enc_csn_id=encounter_id, **clinic_fields, **fields)

    def make_order(time, status="Sent"):
        return dict(
            pat_id="a", order_inst=time, atc_code="N07BC51", order_status_nm=status
        )

    tables = (
        make_upstream_df(
            spark,
            "encounters",
            make_visit(
                1,
                "2020-01-01",
                hosp_disch_time="2020-01-02",
                rsn_for_visit_list="oldest",
            ),
            make_visit(
                2,
                "2020-02-01",
                hosp_disch_time="2020-02-02",
                rsn_for_visit_list="tied, lower",
            ),
            make_visit(3, "2020-02-01", rsn_for_visit_list="tied, higher"),
            make_visit(4, "2020-03-01", rsn_for_visit_list="simultaneous"),
            make_appointment(10, "2020-01-05"),
            make_appointment(11, "2020-03-01", appt_status_nm="Scheduled"),
            make_appointment(
                11, "2020-03-01", appt_status_nm="Completed", loaded_at="2020-03-02"
            ),
        ),
        make_upstream_df(
            spark,
            "medications",
            make_order("2020-01-10"),
            make_order("2020-02-10"),
            make_order("2020-02-20", "Canceled"),
        ),
        make_upstream_df(spark, "patients"),
        make_upstream_df(
            spark,
            "bridge_enrollment",
            dict(pat_id="a", enroll_status_name="Enrolled"),
            dict(pat_id="a", enroll_status_name="Declined"),
        ),
    )
    columns = ("pat_enc_csn_id", "appt_status_nm", "bup_previous_time")
    columns += ("emer_rsn_visit", "emer_disch_time", "bridge_status", "sex")
    matched_row = (
        11,
        "Completed",
        datetime(2020, 2, 10),
        "tied, higher",
        None,
        "Enrolled",
        None,
    )
    row_without_order = (
        10,
        None,
        None,
        "oldest",
        datetime(2020, 1, 2),
        "Enrolled",
        None,
    )
    assert collect_sorted_rows(build_mart_from_raw(*tables, RUN_DATE), *columns) == [
        matched_row
    ]
    mart_with_unmatched = build_mart_from_raw(*tables, RUN_DATE, keep_unmatched=True)
    assert collect_sorted_rows(mart_with_unmatched, *columns) == [
        row_without_order,
        matched_row,
    ]


def test_mart_with_materialized_events_matches_sql_definition(spark, data_dir):
    encounters, orders, patients, contacts = (
        read_table(spark, data_dir, n) for n in RAW_INPUTS
    )
    mart = treatment_mart(
        models.stage_encounters(encounters),
        models.stage_medication_orders(orders),
        models.stage_patients(patients, RUN_DATE),
        contacts,
        store_events=True,
    )
    assert_tables_equal(
        mart, run_sql(data_dir, build_definition_sql("opioid_treatment_mart"))
    )


def test_cube_view_is_sorted_and_reflects_source_changes(spark, sample, tmp_path):
    cells = [
        tuple(row)[:3]
        for row in marts.clinic_patient_cube(spark, sample, tmp_path).collect()
    ]
    assert cells == sorted(
        cells, key=lambda cell: [(value is None, value) for value in cell]
    )
    one_visit = make_upstream_df(
        spark, "clinic_visits", dict(contact_date="2020/1/5", department_name="A")
    )
    clinic_denominators(one_visit).createOrReplaceTempView("clinic_denominators")
    assert (
        collect_sorted_rows(spark.table("clinic_patient_cube"), "unique_patient_count")
        == [(1,)] * 8
    )


def test_link_deaths_assigns_best_presumed_match_to_all_patients_sharing_mrn(spark):
    def make_manifest_row(line_no, mrn, score, status=1, exact=None):
        date_fields = dict(
            ndi_year_death_full="2020", ndi_month_death="1", ndi_day_death=str(line_no)
        )
        match_fields = dict(
            ndi_prob_score=score, ndi_status_code=status, ndi_exact_match=exact
        )
        return dict(line_no=line_no, pat_mrn_id=mrn, **date_fields, **match_fields)

    rows = [
        make_manifest_row(1, 5, None),
        make_manifest_row(3, 5, 80),
        make_manifest_row(2, 5, 80, exact="*"),
        make_manifest_row(4, 5, 99, status=0),
    ]
    manifest = make_upstream_df(
        spark,
        "death_manifest",
        *rows,
        make_manifest_row(5, 12345678, 1),
        make_manifest_row(6, 9, 1)
    )
    patients = [
        dict(pat_id="a", pat_mrn_id=5),
        dict(pat_id="short", pat_mrn_id=1234567),
    ]
    registry_rows = [
        dict(pat_id="b", pat_mrn_id=5),
        dict(pat_id="a", pat_mrn_id=12345678),
    ]
    links = link_deaths(
        manifest,
        make_upstream_df(spark, "patients", *patients),
        make_upstream_df(spark, "id_registry", *registry_rows),
    )
    assert collect_sorted_rows(links) == [
        ("a", "2020/1/2", "Y", 80),
        ("a", "2020/1/5", "N", 1),
        ("b", "2020/1/2", "Y", 80),
    ]


def test_only_not_null_check_fails_on_nulls(spark):
    tests = [
        ColumnTest("list", "pat_id", "unique"),
        ColumnTest("list", "pat_id", "not_null"),
        ColumnTest("list", "enroll_status_name", "accepted_values", ("Enrolled",)),
    ]
    report = failure_report(
        {"list": make_upstream_df(spark, "bridge_enrollment", {}, {})}, tests
    )
    assert collect_sorted_rows(report, "test_name", "failures", "status") == [
        ("accepted_values", 0, "pass"),
        ("not_null", 2, "fail"),
        ("unique", 0, "pass"),
    ]


def test_freshness_threshold_is_30_days_inclusive(spark):
    tables = {
        "at the limit": make_upstream_df(
            spark, "diagnoses", dict(loaded_at="2024-05-31")
        ),
        "beyond": make_upstream_df(spark, "diagnoses", dict(loaded_at="2024-05-30")),
        "empty": make_upstream_df(spark, "diagnoses"),
    }
    assert collect_sorted_rows(
        freshness_report(tables, RUN_DATE), "table_name", "age_days", "status"
    ) == [
        ("at the limit", 30, "pass"),
        ("beyond", 31, "error"),
        ("empty", None, "error"),
    ]


def test_link_deaths_scans_each_registry_once_and_ignores_null_mrns(spark, tmp_path):
    # The patient IDs and medical record numbers (MRNs) are synthetic.
    pairs = [("a", 1), ("a", 1), ("b", None), (None, 1)]
    patients = [dict(pat_id=patient_id, pat_mrn_id=mrn) for patient_id, mrn in pairs]
    manifest_rows = [
        dict(line_no=n, pat_mrn_id=mrn, ndi_status_code=1)
        for n, mrn in enumerate([1, None])
    ]
    folder = write_upstream_tables(
        tmp_path, death_manifest=manifest_rows, patients=patients, id_registry=patients
    )
    links = link_deaths(*[read_table(spark, folder, name) for name in LINKAGE_INPUTS])
    assert collect_sorted_rows(links, "pat_id") == [(None,), ("a",)]
    assert count_column_scans(links, "pat_id") == 2
