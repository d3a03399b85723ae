"""Nested case-control study of mortality, with controls selected by risk-set sampling."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sha2,
    struct,
    when,
    year,
)

from wardmill.cohorts.buprenorphine import build_supply_periods
from wardmill.functions.rules import all_not_null
from wardmill.operators.groups import max_row_per_key, union_all
from wardmill.session import materialize

_STRATUM_COLUMNS = ["sex", "decade"]
_HASH_RING_BITS = 60


def build_matched_sets(
    cohort_entries: DataFrame,
    deaths: DataFrame,
    staged_patients: DataFrame,
    medications: DataFrame,
    study_end: date,
    controls_per_case: int = 4,
    exposure_days: int = 30,
) -> DataFrame:
    """Match each death on sex and birth decade to controls in the cohort and alive on that date.

    Members are placed on a hash ring by patient ID, and each case takes the next eligible members
    on the ring, giving a reproducible pseudorandom sample. ``member_no`` is 0 for the case.
    ``treated`` is true if buprenorphine covered any of the ``exposure_days`` before the death.
    """
    patients_with_birth_date = staged_patients.where(all_not_null("birth_date"))
    members = (
        max_row_per_key(patients_with_birth_date, ["pat_id"], ["birth_date", "sex"])
        .join(cohort_entries, "pat_id")
        .join(deaths, "pat_id", "left")
        .where(col("entry_date") <= least("death_date", lit(study_end)))
        .withColumn("decade", floor(year("birth_date") / 10))
        .withColumn("digest", sha2("pat_id", 256))
        .select("pat_id", *_STRATUM_COLUMNS, "digest", "entry_date", "death_date")
    )
    members = materialize(members, "members")
    cases = materialize(_get_cases(members, study_end), "cases")
    case_members = cases.withColumns({"pat_id": col("case_id"), "member_no": lit(0)})
    matched_sets = union_all(
        [case_members, *_select_controls(cases, members, controls_per_case)]
    )

    coverage_intervals = (
        build_supply_periods(medications, study_end, max_gap_days=0)
        .groupBy("pat_id", "run_no")
        .agg(F.min("first_day").alias("first"), F.max("last_day").alias("last"))
        .groupBy("pat_id")
        .agg(collect_list(struct("first", "last")).alias("stretches"))
    )
    index_date = col("index_date")
    exposure_start = col("index_date") - exposure_days
    is_treated = exists(
        "stretches", lambda x: (x["first"] < index_date) & (x["last"] >= exposure_start)
    )
    return matched_sets.join(coverage_intervals, "pat_id", "left").select(
        "case_id",
        "member_no",
        "pat_id",
        "index_date",
        "candidate_count",
        coalesce(is_treated, lit(False)).alias("treated"),
    )


def _get_cases(members: DataFrame, study_end: date) -> DataFrame:
    """Return cases with their risk-set sizes, a running sum of daily entries minus deaths."""
    events = members.unpivot(
        _STRATUM_COLUMNS, ["entry_date", "death_date"], "event", "index_date"
    )
    risk_set_sizes = (
        events.where(col("index_date") <= study_end)
        .groupBy(*_STRATUM_COLUMNS, "index_date")
        .agg(F.sum(when(col("event") == "entry_date", 1).otherwise(-1)).alias("change"))
        .withColumn(
            "candidate_count",
            F.sum("change").over(
                Window.partitionBy(*_STRATUM_COLUMNS).orderBy("index_date")
            ),
        )
    )
    renames = {"pat_id": "case_id", "digest": "case_digest", "death_date": "index_date"}
    cases = (
        members.where(all_not_null("death_date"))
        .drop("entry_date")
        .withColumnsRenamed(renames)
    )
    return cases.join(risk_set_sizes.drop("change"), [*_STRATUM_COLUMNS, "index_date"])


def _select_controls(
    cases: DataFrame, members: DataFrame, controls_per_case: int
) -> list[DataFrame]:
    """Select controls from nearby hash ring buckets, widening the search if too few are found.

    At ``level`` n the ring is split into 2 ** n buckets (the ``arc`` column). Each case searches
    its own bucket and the next, starting at the level where a bucket holds a few times the
    candidates it needs. This avoids joining every case to its entire stratum.
    """
    level = col("level")
    index_date = col("index_date")
    initial_level = floor(log2(col("candidate_count") / (3 * controls_per_case))).cast(
        "int"
    )
    pending_cases = cases.where("candidate_count > 0").withColumn(
        "level", greatest(initial_level, lit(0))
    )
    case_bucket = _hash_ring_bucket("case_digest")
    search_buckets = array_distinct(
        array(case_bucket, (case_bucket + 1) % expr("shiftleft(1L, level)"))
    )
    wraps_around = col("digest") < col("case_digest")
    case_window = Window.partitionBy("case_id")
    control_dfs = []
    while not pending_cases.isEmpty():
        levels = pending_cases.groupBy(*_STRATUM_COLUMNS, "level").agg(
            F.max(index_date).alias("last_case")
        )
        candidates = members.join(materialize(levels, "levels"), _STRATUM_COLUMNS)
        candidates = candidates.where("entry_date <= last_case").withColumn(
            "arc", _hash_ring_bucket("digest")
        )
        matched_controls = (
            pending_cases.withColumn("arc", explode(search_buckets))
            .join(candidates, [*_STRATUM_COLUMNS, "level", "arc"])
            .where(
                (col("entry_date") <= index_date)
                & ~(col("death_date") <= index_date).eqNullSafe(True)
            )
            .where((level == 0) | (col("arc") != case_bucket) | ~wraps_around)
            .withColumn(
                "member_no",
                row_number().over(case_window.orderBy(wraps_around, "digest")),
            )
            .where(col("member_no") <= controls_per_case)
            .withColumn("size", count("*").over(case_window))
            .where((level == 0) | (col("size") == controls_per_case))
            .select(*cases.columns, "pat_id", "member_no")
        )
        control_dfs.append(materialize(matched_controls, "controls"))
        unmatched_cases = pending_cases.where(level > 0).join(
            control_dfs[-1], "case_id", "left_anti"
        )
        pending_cases = materialize(
            unmatched_cases.withColumn("level", greatest(level - 2, lit(0))), "cases"
        )
    return control_dfs


def _hash_ring_bucket(digest_col: str) -> Column:
    position = (
        f"CAST(conv(left({digest_col}, {_HASH_RING_BITS // 4}), 16, 10) AS BIGINT)"
    )
    return expr(f"shiftright({position}, {_HASH_RING_BITS} - level)")
