"""Tests for the ML models: holdout accuracy, temporal leakage and recovery of known effects."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import make_upstream_df, collect_sorted_rows
from wardmill.definitions import build_definition_sql
from wardmill.learning.bridge_effect import estimate_bridge_effect
from wardmill.learning.segments import cluster_by_utilization
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table

CURRENT_ENCOUNTERS_SQL = build_definition_sql("current_encounters")
SCORED_APPOINTMENTS_SQL = f"""
    SELECT pat_enc_csn_id, pat_id, appt_status_nm = 'No Show' FROM ({CURRENT_ENCOUNTERS_SQL})
    WHERE department_name = 'START' AND pat_id IS NOT NULL AND appt_time >= DATE '2023-07-01'
        AND appt_status_nm IN ('Completed', 'No Show')
"""
SCORED_DISCHARGES_SQL = f"""
    SELECT pat_enc_csn_id, pat_id, within_30d FROM ({build_definition_sql("emergency_revisits")})
    WHERE hosp_disch_time::DATE BETWEEN DATE '2023-07-01' AND DATE '2024-05-30'
"""
SCORED_STAYS_SQL = f"""
    SELECT pat_enc_csn_id, tot_chgs FROM ({CURRENT_ENCOUNTERS_SQL})
    WHERE hosp_admsn_time BETWEEN DATE '2023-07-01' AND hosp_disch_time
"""
UTILIZATION_COUNTS_SQL = f"""
    SELECT pat_id, count(emer_adm_date), count(inp_adm_date),
        count(*) FILTER (department_name = 'START'),
        count(appt_time) FILTER (department_name IS DISTINCT FROM 'START')
    FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE pat_id IS NOT NULL GROUP BY pat_id
"""


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    rows = [
        dict(pat_enc_csn_id=n, pat_id=p, department_name="START")
        for n, p in enumerate("abcc")
    ]
    segments = cluster_by_utilization(make_upstream_df(spark, "encounters", *rows))
    assert collect_sorted_rows(segments, "pat_id", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_weighting_recovers_true_effect_under_confounding(spark):
    rng = random.Random(8)
    start = datetime(2022, 6, 1)
    contacts, visits = [], []
    for patient_id in map(str, range(3000)):
        # Prior attendance raises both enrollment and later attendance; the true effect is 0.2.
        attended_before = rng.random() < 0.5
        enrolled = rng.random() < (0.8 if attended_before else 0.2)
        attended_after = rng.random() < 0.1 + 0.5 * attended_before + 0.2 * enrolled
        status = "Enrolled" if enrolled else "Declined"
        contacts.append(
            dict(pat_id=patient_id, enroll_status_name=status, enroll_start_dt=start)
        )
        for offset_days in [-20] * attended_before + [20] * attended_after:
            visits.append(
                dict(pat_id=patient_id, appt_time=start + timedelta(days=offset_days))
            )
    common_fields = dict(department_name="START", appt_status_nm="Completed")
    encounters = [
        visit | common_fields | dict(pat_enc_csn_id=n) for n, visit in enumerate(visits)
    ]
    result = estimate_bridge_effect(
        make_upstream_df(spark, "bridge_enrollment", *contacts, {}),
        make_upstream_df(spark, "encounters", *encounters),
        make_upstream_df(spark, "diagnoses"),
        make_upstream_df(spark, "patients"),
        RUN_DATE,
    )
    measures = {row.measure: row for row in result.collect()}
    effect = measures["any_treatment_visit"]
    assert effect.crude_difference > 0.45
    assert 0.1 < effect.interval_low < 0.2 < effect.interval_high < 0.3
    assert abs(measures["recent_treatment"].adjusted_difference) < 0.03
