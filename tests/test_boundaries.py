"""Boundary-value tests for the thresholds used in cohort studies and reports."""

from datetime import datetime, timedelta

import pytest

from tests.support import make_upstream_df, collect_sorted_rows, make_df
from wardmill.cohorts import (
    bridge,
    buprenorphine,
    emergency,
    mortality,
    overdose,
    treatment,
)
from wardmill.quality.time_faults import encounter_time_faults
from wardmill.reports import hospital_flow
from wardmill.settings import RUN_DATE
from wardmill.staging.models import stage_diagnoses


def day(offset: float) -> datetime:
    return datetime(2020, 1, 1) + timedelta(days=offset)


def encounters(spark, *rows: dict):
    rows_with_ids = [
        dict(pat_enc_csn_id=n, pat_id="a") | row for n, row in enumerate(rows)
    ]
    return make_upstream_df(spark, "encounters", *rows_with_ids)


def order(pat_id: str, start_day: int, end_day: int | None = None) -> dict:
    defaults = dict(atc_code="N07BC01", order_status_nm="Sent")
    return dict(
        pat_id=pat_id,
        order_inst=day(start_day),
        end_date=end_day and day(end_day),
        **defaults
    )


def diagnosis(pat_id: str, contact_day: int, code: str = "F11.20") -> dict:
    return dict(pat_id=pat_id, contact_date=day(contact_day), current_icd10_list=code)


def make_stay(admission_day: float, discharge_day: float) -> dict:
    return dict(inp_adm_date=day(admission_day), hosp_disch_time=day(discharge_day))


def make_deaths_df(spark, **death_days: int):
    rows = [(pat_id, day(offset).date()) for pat_id, offset in death_days.items()]
    return make_df(spark, "pat_id string, death_date date", rows)


def test_retention_requires_order_180_to_270_days_after_first_order(spark):
    followup_days = {"a": 179, "b": 180, "c": 270, "d": 271}
    completed_visit = dict(
        department_name="START", appt_status_nm="Completed", appt_time=day(0)
    )
    cascade_df = treatment.compute_care_cascade(
        make_upstream_df(
            spark,
            "diagnoses",
            *[diagnosis(p, 0) for p in followup_days],
            diagnosis("too late", 1)
        ),
        encounters(
            spark,
            *[completed_visit | dict(pat_id=p) for p in (*followup_days, "too late")]
        ),
        make_upstream_df(
            spark,
            "medications",
            *[order(p, n) for p in followup_days for n in (-1, 0, followup_days[p])]
        ),
    )
    assert collect_sorted_rows(cascade_df) == [(2020, 5, 4, 4, 4, 2)]


def test_bridge_windows_exclude_index_date_and_require_complete_followup(spark):
    enrollment_df = make_upstream_df(
        spark,
        "bridge_enrollment",
        dict(pat_id="a", enroll_status_name="Enrolled", enroll_start_dt=day(0.5)),
        dict(
            pat_id="b",
            enroll_status_name="Declined",
            enroll_start_dt="2024-01-01 23:00",
        ),
        dict(pat_id="c", enroll_status_name="Withdrawn", enroll_start_dt="2024-01-02"),
    )
    visits_df = encounters(
        spark, *[dict(emer_adm_date=day(n)) for n in (-181, -180, -1, 0, 180, 181)]
    )
    assert collect_sorted_rows(
        bridge.compare_pre_post_visits(enrollment_df, visits_df, RUN_DATE)
    ) == [
        ("Declined", 1, 0, 0, 0, 0),
        ("Enrolled", 1, 2, 1, 1, 0),
    ]


def test_overlap_requires_admission_strictly_within_another_stay(spark):
    stays_df = encounters(
        spark,
        make_stay(0, 10),
        make_stay(0, 1),
        make_stay(2, 3),
        make_stay(5, 6),
        make_stay(10, 11),
    )
    assert collect_sorted_rows(
        encounter_time_faults(stays_df), "pat_enc_csn_id", "fault"
    ) == [
        (2, "overlapping_stay"),
        (3, "overlapping_stay"),
    ]


def test_deaths_are_counted_through_study_end_date(spark):
    staged_df = stage_diagnoses(
        make_upstream_df(spark, "diagnoses", *[diagnosis(p, 0) for p in "abcde"])
    )
    deaths_df = make_deaths_df(spark, a=-1, b=0, c=100, d=101)
    study_end = day(100).date()
    assert collect_sorted_rows(
        mortality.estimate_survival_after_opioid_diagnosis(
            staged_df, deaths_df, study_end
        )
    ) == [
        ("opioid_only", 0, 4, 1, 0.75),
        ("opioid_only", 100, 3, 1, pytest.approx(0.5)),
    ]
    rates_df = mortality.compute_mortality_by_substance(staged_df, deaths_df, study_end)
    assert collect_sorted_rows(
        rates_df, "patient_count", "person_days", "death_count"
    ) == [(4, 304, 2)]


def test_return_visits_do_not_extend_index_period(spark):
    visits_df = encounters(
        spark, *[dict(emer_adm_date=day(n)) for n in (0, 0, 20, 30.9, 31, 61, 62)]
    )
    index_visits = collect_sorted_rows(
        emergency.select_index_visits(visits_df),
        "pat_enc_csn_id",
        "index_no",
        "return_count",
    )
    assert index_visits == [(0, 1, 3), (4, 2, 1), (6, 3, 0)]


def test_episode_splits_only_when_gap_exceeds_30_days(spark):
    intervals = [(0, 9), (2, 4), (40, 49), (81, 300)]
    orders_df = make_upstream_df(
        spark, "medications", *[order("a", *interval) for interval in intervals]
    )
    episodes_df = buprenorphine.build_treatment_episodes(orders_df, RUN_DATE)
    assert collect_sorted_rows(episodes_df, "episode_no", "covered_days") == [
        (1, 20),
        (2, 220),
    ]
    adherence_df = buprenorphine.compute_days_covered(orders_df, RUN_DATE)
    assert collect_sorted_rows(adherence_df, "covered_days", "longest_gap") == [
        (119, 31)
    ]


def test_adherence_requires_144_of_180_days_covered(spark):
    orders_df = make_upstream_df(
        spark, "medications", order("a", 0, 142), order("b", 0, 143), order("c", 1)
    )
    adherence_df = buprenorphine.compute_days_covered(
        orders_df, run_date=day(179).date()
    )
    columns = ("pat_id", "longest_gap", "adherent")
    assert collect_sorted_rows(adherence_df, *columns) == [
        ("a", 37, False),
        ("b", 36, True),
    ]


def test_overdose_is_attributed_to_treatment_phase_of_previous_day(spark):
    overdoses = [
        diagnosis("a", offset, "T40.1X1A") for offset in (0, 10, 11, 38, 39, 51)
    ]
    rates_df = overdose.compute_rates_by_treatment_phase(
        make_upstream_df(spark, "diagnoses", *overdoses),
        make_upstream_df(spark, "medications", order("a", 0, 9)),
        make_deaths_df(spark, a=50),
        study_end=RUN_DATE,
    )
    assert collect_sorted_rows(rates_df, "phase", "person_days", "overdose_count") == [
        ("just_stopped", 28, 2),
        ("off", 12, 1),
        ("supplied", 10, 1),
    ]


def test_census_fills_date_gaps_and_ends_at_run_date(spark):
    stays_df = encounters(spark, make_stay(0.1, 0.9), make_stay(0, 2), make_stay(4, 9))
    census_df = hospital_flow.daily_census(stays_df, run_date=day(5).date())
    assert [row[2:] for row in collect_sorted_rows(census_df)] == [
        (2, 1, 1),
        (0, 0, 1),
        (0, 1, 0),
        (0, 0, 0),
        (1, 0, 1),
        (0, 0, 1),
    ]


def test_readmissions_exclude_transfers(spark):
    stays_df = encounters(
        spark,
        make_stay(0, 5.1),
        make_stay(5.9, 10),
        make_stay(40, 41),
        make_stay(72, 73),
    )
    assert collect_sorted_rows(hospital_flow.readmissions(stays_df, RUN_DATE)) == [
        (2020, 3, 1, 1 / 3)
    ]


def test_length_of_stay_percentiles_are_not_interpolated(spark):
    lengths = [timedelta(minutes=minutes) for minutes in range(1, 11)]
    stays = [
        dict(hosp_admsn_time=day(0), hosp_disch_time=day(0) + length)
        for length in lengths
    ]
    summary_df = hospital_flow.length_of_stay_summary(encounters(spark, *stays))
    assert collect_sorted_rows(summary_df, "mean_mins", "median_mins", "p90_mins") == [
        (5.5, 5, 9)
    ]
