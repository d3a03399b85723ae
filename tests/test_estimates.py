"""Tests for the accuracy of sketch-based estimates and the convergence of provider PageRank."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import collect_sorted_rows, run_sql, get_sample_dir
from wardmill.definitions import build_definition_sql
from wardmill.estimates import jobs
from wardmill.reports.jobs import provider_handoff_rank


@pytest.fixture(scope="session")
def sample():
    """Use a dataset large enough that the sketches are no longer exact."""
    return get_sample_dir("sf0.1")


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [(abs(a[-1] - b[-1]), b[-1]) for a, b in zip(estimated, exact)]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )


def test_approx_patient_cube_is_close_to_exact_counts(spark, data_dir):
    query = """
        SELECT grouping(department_name, enc_type_nm, year) AS subtotal_id,
            department_name, enc_type_nm, year, count(DISTINCT pat_id) AS patients
        FROM (SELECT *, year(contact_date) AS year FROM encounters WHERE pat_id IS NOT NULL)
        GROUP BY CUBE (department_name, enc_type_nm, year)
        HAVING patients > 0
    """
    estimated_df = jobs.approx_clinic_patient_cube(spark, data_dir)
    assert_close_counts(
        collect_sorted_rows(estimated_df), collect_sorted_rows(run_sql(data_dir, query))
    )


def test_approx_rolling_patients_are_close_to_exact_counts(spark, data_dir):
    query = """
        WITH seen AS (
            SELECT DISTINCT department_specialty, pat_id,
                date_trunc('month', contact_date)::DATE AS contact_month
            FROM encounters WHERE pat_id IS NOT NULL AND contact_date IS NOT NULL
        )
        SELECT department_specialty, contact_month, count(*) AS month_estimate,
            (
                SELECT count(DISTINCT pat_id) FROM seen
                WHERE department_specialty IS NOT DISTINCT FROM s.department_specialty
                    AND date_diff('month', contact_month, s.contact_month) BETWEEN 0 AND 11
            ) AS year_estimate
        FROM seen AS s GROUP BY department_specialty, contact_month
    """
    exact = run_sql(data_dir, query)
    estimated = jobs.approx_rolling_active_patients(spark, data_dir).toArrow()
    for estimate_column in ("month_estimate", "year_estimate"):
        columns = ("department_specialty", "contact_month", estimate_column)
        assert_close_counts(
            collect_sorted_rows(estimated, *columns),
            collect_sorted_rows(exact, *columns),
        )


def test_approx_quantiles_are_observed_charges_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT department_specialty, year(contact_date), list(tot_chgs ORDER BY tot_chgs)
        FROM ({build_definition_sql("current_encounters")}) WHERE tot_chgs IS NOT NULL GROUP BY ALL
    """
    exact = collect_sorted_rows(run_sql(data_dir, query))
    estimated = collect_sorted_rows(jobs.approx_charge_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [(*row[:2], len(row[2])) for row in exact]
    for (*_, count, p50, p90, p99), (*_, charges) in zip(estimated, exact):
        assert p50 <= p90 <= p99
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert value in charges
            assert bisect_left(charges, value) <= (quantile + 0.005) * count + 1
            assert bisect_right(charges, value) >= (quantile - 0.005) * count - 1


def test_frequent_codes_include_all_heavy_hitters_and_no_rare_codes(spark, data_dir):
    code_counts = Counter(
        run_sql(data_dir, build_definition_sql("code_mentions"))["code"].to_pylist()
    )
    total = code_counts.total()
    estimated = collect_sorted_rows(jobs.approx_frequent_codes(spark, data_dir))
    assert {code for code, n in code_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in estimated
    }
    for code, estimate, total_mentions in estimated:
        assert code_counts[code] >= 0.004 * total
        assert abs(estimate - code_counts[code]) <= 0.001 * total
        assert total_mentions == total


def test_provider_pagerank_converges_to_fixed_point(spark, data_dir):
    edges = collect_sorted_rows(
        run_sql(data_dir, build_definition_sql("provider_handoffs"))
    )
    rank_rows = collect_sorted_rows(provider_handoff_rank(spark, data_dir))
    scores = {row[0]: row[3] for row in rank_rows}
    out_weights = Counter()
    in_weights = Counter()
    contributions = Counter()
    for src, dst, weight in edges:
        out_weights[src] += weight
        in_weights[dst] += weight
    for src, dst, weight in edges:
        contributions[dst] += scores[src] * weight / out_weights[src]
    providers = sorted(out_weights | in_weights)
    assert [row[:3] for row in rank_rows] == [
        (p, in_weights[p], out_weights[p]) for p in providers
    ]
    teleport_mass = 0.15 + 0.85 * sum(
        score for provider, score in scores.items() if not out_weights[provider]
    )
    next_scores = {
        provider: teleport_mass / len(scores) + 0.85 * contributions[provider]
        for provider in scores
    }
    assert scores == pytest.approx(next_scores, rel=1e-8)
