"""Reconciliation of raw tables with their source, reloading only stale year partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    md5,
    to_json,
    unhex,
    zeroifnull,
)

from wardmill.ingest.landing import LandingZone
from wardmill.ingest.tables import (
    SUBSTANCE_USE_REGISTRY,
    CopiedTable,
    get_source_tables,
)
from wardmill.operators.groups import union_all
from wardmill.session import materialize, run_concurrently
from wardmill.sources.extract import Upstream


def repair_stale_years(
    zone: LandingZone, upstream: Upstream, run_date: date
) -> DataFrame:
    """Reload yearly tables' partitions that have missing or surplus rows, and report on all years.

    The current-year refresh misses late-arriving, updated and deleted rows in earlier years.
    Returns one row per table and year with the ``missing_rows`` and ``surplus_rows`` found, and the
    ``row_count`` and ``loaded_at`` after the repair.
    """
    years = range(zone.first_year, run_date.year + 1)

    def repair_table(spec: CopiedTable) -> DataFrame:
        actual = zone.read(SUBSTANCE_USE_REGISTRY, spec.name)
        expected = spec.rows(zone.spark, upstream, run_date, years)
        diffs = materialize(
            count_row_diffs_by_year(actual.where(col("year").isin(*years)), expected),
            "stale",
        )
        if stale_years := sorted(row.year for row in diffs.collect()):
            zone.replace_years(upstream, spec, stale_years, run_date)
        repaired = zone.read(SUBSTANCE_USE_REGISTRY, spec.name).select(
            "year", "loaded_at"
        )
        year_spine = zone.spark.range(years.start, years.stop, numPartitions=1).toDF(
            "year"
        )
        count_columns = ("missing_rows", "surplus_rows", "row_count")
        return (
            union_all([year_spine, diffs, repaired.withColumn("row_count", lit(1))])
            .where(col("year").isin(*years))
            .groupBy(lit(spec.name).alias("table_name"), "year")
            .agg(
                *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
                F.max("loaded_at").alias("loaded_at"),
            )
        )

    yearly_specs = [
        spec for spec in get_source_tables(SUBSTANCE_USE_REGISTRY) if spec.yearly
    ]
    return union_all(
        run_concurrently(zone.spark, repair_table, yearly_specs, zone.tables_at_once)
    )


def count_row_diffs_by_year(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Count missing and surplus rows for each year that differs, ignoring ``loaded_at``.

    Rows are shuffled once, as 16-byte hashes with a +1/-1 sign. Each duplicate is counted.
    """
    values = [
        col(name).cast("string") for name in expected.columns if name != "loaded_at"
    ]
    row_hash = unhex(md5(to_json(array(*values)))).alias("digest")
    signed_hashes = [
        df.select("year", row_hash, lit(sign).alias("sign"))
        for df, sign in ((expected, 1), (actual, -1))
    ]
    count_diff = col("lack")
    return (
        union_all(signed_hashes)
        .groupBy("year", "digest")
        .agg(F.sum("sign").alias("lack"))
        .where(count_diff != 0)
        .groupBy("year")
        .agg(
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
        )
    )
