"""Tests for data releases using Python's HMAC and matrix rank checks. All keys are dummy values."""

import hmac
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows, run_sql, make_df
from wardmill.definitions import build_definition_sql
from wardmill.marts.clinic_population import DIMENSIONS
from wardmill.releases import jobs
from wardmill.releases.pseudonyms import RELEASED_COLUMNS, hmac_sha256
from wardmill.releases.suppression import find_inferable_cells, suppressed_cube


def keyed(text: str, key: str = "made up") -> str:
    return hmac.new(key.encode(), text.encode(), "sha256").hexdigest()


def test_hmac_sha256_matches_stdlib_for_any_key_length(spark):
    keys = ["k", "é" * 32, "x" * 65]
    hashes = spark.range(1).select(*[hmac_sha256(key, lit("tëxt ")) for key in keys])
    assert list(hashes.first()) == [keyed("tëxt ", key) for key in keys]


def test_research_extract_matches_pseudonymized_mart(spark, awkward, tmp_path):
    expected = {}
    for row in run_sql(
        awkward, build_definition_sql("opioid_treatment_mart")
    ).to_pylist():
        date_shift = timedelta(
            weeks=1 + int(keyed(f"shift:{row['pat_id']}")[:8], 16) % 52
        )
        row |= {
            name: value - date_shift
            for name, value in row.items()
            if isinstance(value, datetime)
        }
        row |= dict(
            year=row["appt_time"].year,
            age_yrs=row["age_yrs"] and min(row["age_yrs"], 90),
        )
        pseudonyms = (
            keyed(f"patient:{row['pat_id']}"),
            keyed(f"encounter:{row['pat_enc_csn_id']}"),
        )
        expected[pseudonyms] = tuple(row[name] for name in RELEASED_COLUMNS)
    jobs.research_extract(spark, awkward, str(tmp_path), key="made up")
    released_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/research_extract")
    )
    assert (
        len(released_rows) > 10
        and {row[:2]: row[2:] for row in released_rows} == expected
    )


@pytest.mark.parametrize("key", [None, ""])
def test_research_extract_requires_key(spark, empty, monkeypatch, key):
    monkeypatch.delenv("WARDMILL_STUDY_KEY", raising=False)
    with pytest.raises(ValueError, match="key"):
        jobs.research_extract(spark, empty, key=key)


@pytest.mark.parametrize("seed", range(3))
def test_suppression_protects_small_counts_without_over_suppressing(spark, seed):
    rng = random.Random(seed)
    levels = [["a", "b", "c", None], ["x", "y", "z"], [1, 2, None]]
    rows = [
        tuple(rng.choices(x, range(1, len(x) + 1))[0] for x in levels)
        for _ in range(700)
    ]
    visits = make_df(spark, "one string, two string, three long", rows)
    cells = collect_sorted_rows(suppressed_cube(visits, visits.columns, max_small=5))
    assert cells == collect_sorted_rows(
        suppressed_cube(visits.repartition(3), visits.columns, max_small=5)
    )

    def contains_row(cell: tuple, row: tuple) -> bool:
        return all(
            cell[0] & (4 >> dim) or cell[1 + dim] == row[dim] for dim in range(3)
        )

    counts = [sum(contains_row(cell, row) for row in rows) for cell in cells]
    assert all(c[4] == (n <= 5) and c[5] in (None, n) for c, n in zip(cells, counts))
    assert cells[-1][-1] == len(rows)
    incidence_matrix = np.array(
        [[contains_row(cell, row) for row in set(rows)] for cell in cells], float
    )
    small_indices = [i for i, cell in enumerate(cells) if cell[4]]
    published_indices = [i for i, cell in enumerate(cells) if cell[5] is not None]

    def discloses_small_count(known_indices: list[int]) -> bool:
        rank = np.linalg.matrix_rank(incidence_matrix[known_indices])
        return any(
            np.linalg.matrix_rank(incidence_matrix[[*known_indices, i]]) == rank
            for i in small_indices
        )

    complementary_indices = set(range(len(cells))) - {
        *small_indices,
        *published_indices,
    }
    assert complementary_indices and not discloses_small_count(published_indices)
    assert all(
        discloses_small_count([*published_indices, i]) for i in complementary_indices
    )


def test_find_inferable_cells_detects_disclosure_by_differencing():
    incidence_matrix = np.array([[1, 1, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1]], bool)
    is_published = np.array([True, True, False, False])
    assert find_inferable_cells(incidence_matrix, is_published).tolist() == [
        True,
        True,
        True,
        False,
    ]


def test_published_cube_keeps_all_cells_and_suppresses_small_counts(
    spark, data_dir, tmp_path
):
    cube = collect_sorted_rows(
        jobs.suppressed_clinic_cube(spark, data_dir, str(tmp_path))
    )
    unsuppressed = run_sql(
        data_dir, build_definition_sql("clinic_distinct_patient_cube")
    )
    unsuppressed = collect_sorted_rows(
        unsuppressed, "subtotal_id", *DIMENSIONS, "row_count"
    )
    for (*key, is_small, published_count), (*expected_key, count) in zip(
        cube, unsuppressed, strict=True
    ):
        assert (key, is_small) == (expected_key, 1 <= count <= 10)
        assert published_count is None or (published_count == count and not is_small)
    published = spark.read.parquet(f"{tmp_path}/suppressed_clinic_cube")
    assert collect_sorted_rows(published) == [(*row[:4], row[5]) for row in cube]
