"""Declarative column-level data tests and source freshness checks."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardmill.clinical.vocabulary import BRIDGE_STATUSES
from wardmill.operators.groups import union_all
from wardmill.sources.sinks import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnTest:
    """A constraint on a single column. Only ``not_null`` fails on nulls."""

    table: str
    column: str
    kind: Literal["unique", "not_null", "accepted_values"]
    accepted: tuple = ()

    def is_broken_by(self, value: Column, row_count: Column) -> Column:
        """Return whether a ``value`` occurring in ``row_count`` rows violates the constraint."""
        match self.kind:
            case "unique":
                return value.isNotNull() & (row_count > 1)
            case "not_null":
                return value.isNull()
            case "accepted_values":
                return value.isNotNull() & ~value.isin(*self.accepted)
        raise ValueError(f"Unknown kind of test {self.kind!r}")

    def labels(self) -> list[Column]:
        """Return the literal columns that identify this test in a report."""
        fields = {
            "table_name": self.table,
            "column_name": self.column,
            "test_name": self.kind,
        }
        return [lit(value).alias(name) for name, value in fields.items()]


REGISTRY_TESTS = (
    ColumnTest("stage_patients", "pat_id", "unique"),
    ColumnTest("stage_patients", "pat_id", "not_null"),
    ColumnTest("death_index_linkage", "pat_id", "unique"),
    ColumnTest("death_index_linkage", "pat_id", "not_null"),
    ColumnTest(
        "bridge_enrollment", "enroll_status_name", "accepted_values", BRIDGE_STATUSES
    ),
)


class ChecksFailed(RuntimeError):
    """Raised on failure in strict mode, after all checks have run and the report is saved."""


class Verdict(NamedTuple):
    """A saved report and whether all of its checks passed."""

    report: DataFrame
    passed: bool


def offending_values(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = REGISTRY_TESTS
) -> DataFrame:
    """Return one row per test and failing value, with that value's row count."""
    value = col("value")
    row_count = col("row_count")
    violation_dfs = []
    for counts, column_tests in _value_counts(tables, tests):
        violations = [
            when(test.is_broken_by(value, row_count), struct(*test.labels()))
            for test in column_tests
        ]
        violation_dfs.append(
            counts.withColumn("test", explode(array(*violations)))
            .where(col("test").isNotNull())
            .select("test.*", value.cast("string").alias("bad_value"), row_count)
        )
    return union_all(violation_dfs)


def failure_report(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = REGISTRY_TESTS
) -> DataFrame:
    """Return one row per test. ``failures`` counts rows for ``not_null``, else distinct values."""
    value = col("value")
    row_count = col("row_count")

    def summarize(test: ColumnTest) -> Column:
        weight = row_count if test.kind == "not_null" else lit(1)
        failures = zeroifnull(F.sum(when(test.is_broken_by(value, row_count), weight)))
        return struct(*test.labels(), failures.alias("failures"))

    report = union_all(
        counts.agg(array(*map(summarize, column_tests)).alias("lines")).select(
            inline("lines")
        )
        for counts, column_tests in _value_counts(tables, tests)
    )
    return report.withColumn(
        "status", when(col("failures") == 0, "pass").otherwise("fail")
    )


def freshness_report(
    tables: Mapping[str, DataFrame], run_date: date, max_age_days: int = 30
) -> DataFrame:
    """Return the age of each table's latest ``loaded_at``. Stale or empty tables get ``error``."""
    latest_loads = union_all(
        df.agg(
            lit(name).alias("table_name"), F.max("loaded_at").alias("newest_loaded_at")
        )
        for name, df in tables.items()
    )
    age_days = datediff(lit(run_date), "newest_loaded_at").cast("long")
    status = when(age_days <= max_age_days, "pass").otherwise("error")
    return latest_loads.withColumns({"age_days": age_days, "status": status})


def save_report(report: DataFrame, path: str) -> Verdict:
    """Save a data test or freshness report, log the failed checks and return the result."""
    saved_report = replace_table(report, path)
    failures = saved_report.where(col("status") != "pass").collect()
    for failure in failures:
        log.warning("Check did not pass: %s", failure.asDict())
    return Verdict(saved_report, passed=not failures)


def _value_counts(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> Iterator[tuple[DataFrame, list[ColumnTest]]]:
    """Yield each tested column's value counts once, along with all the tests on that column."""
    for table, column in dict.fromkeys((test.table, test.column) for test in tests):
        grouped = tables[table].groupBy(col(column).alias("value"))
        column_tests = [
            test for test in tests if (test.table, test.column) == (table, column)
        ]
        yield grouped.agg(count("*").alias("row_count")), column_tests
