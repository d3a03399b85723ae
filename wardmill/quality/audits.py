"""Audits of ingestion coverage, referential integrity and classification rules."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardmill.functions.clock import calendar_year
from wardmill.functions.rules import RuleSet
from wardmill.ingest.tables import CopiedTable
from wardmill.operators.groups import union_all
from wardmill.settings import FIRST_YEAR

TableColumn = tuple[str, str]

# Maps each parent key to the foreign keys that reference it.
REGISTRY_LINKS: dict[TableColumn, list[TableColumn]] = {
    ("patients", "pat_id"): [
        (table, "pat_id")
        for table in (
            "encounters",
            "diagnoses",
            "medications",
            "flowsheets",
            "bridge_enrollment",
        )
    ],
    ("encounters", "pat_enc_csn_id"): [
        (table, "pat_enc_csn_id")
        for table in ("diagnoses", "medications", "flowsheets")
    ],
    ("providers", "prov_id"): [
        ("encounters", f"{role}_prov_id")
        for role in ("visit", "pcp", "admission", "bill_attend")
    ],
}


def landing_outcomes(
    df: DataFrame, table: CopiedTable, run_date: date, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count an upstream table's rows by year and ingestion outcome.

    A row is ``backfill_only`` if it arrived after its event year ended, because the incremental
    refresh no longer reads that year.
    """
    year = col("year")
    outcome = (
        when(~expr(table.condition or "true").eqNullSafe(True), "other_measure")
        .when(year.isNull(), "undated")
        .when(year < first_year, "too_early")
        .when(year > run_date.year, "future")
        .when(F.year("loaded_at") > year, "backfill_only")
        .otherwise("routine")
    )
    return (
        df.withColumn("year", calendar_year(expr(table.dated_by)))
        .groupBy(lit(table.name).alias("table_name"), year, outcome.alias("outcome"))
        .agg(count("*").alias("row_count"))
    )


def orphan_references(
    tables: Mapping[str, DataFrame],
    relationships: Mapping[TableColumn, Sequence[TableColumn]] = REGISTRY_LINKS,
) -> DataFrame:
    """Count null and orphaned references for each foreign key."""
    return union_all(
        _count_orphans(tables, key, refs) for key, refs in relationships.items()
    )


def _count_orphans(
    tables: Mapping[str, DataFrame],
    parent_key: TableColumn,
    foreign_keys: Sequence[TableColumn],
) -> DataFrame:
    """Count orphans by aggregating the parent and foreign key values together, avoiding a join."""
    key_columns = [parent_key, *foreign_keys]
    key_values = union_all(
        tables[table].select(col(column).alias("value"), lit(i).alias("place"))
        for i, (table, column) in enumerate(key_columns)
    )
    counts = key_values.groupBy("value").agg(
        *[count_if(col("place") == i).alias(f"in_{i}") for i in range(len(key_columns))]
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & (col("in_0") == 0)
    report_rows = []
    for i, (table, column) in enumerate(foreign_keys, start=1):
        row_count = col(f"in_{i}")
        report_rows.append(
            struct(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                zeroifnull(F.sum(row_count)).alias("row_count"),
                zeroifnull(F.sum(when(is_null, row_count))).alias("null_rows"),
                zeroifnull(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
                count_if(is_orphan & (row_count > 0)).alias("orphan_values"),
            )
        )
    return counts.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def rule_case_audit(df: DataFrame, rules: Mapping[str, RuleSet]) -> DataFrame:
    """Count rows by their strict (case-sensitive) and relaxed (case-insensitive) labels.

    The input columns have low cardinality, so the rules run once per distinct combination.
    """
    input_cols = dict.fromkeys(
        column for rule_set in rules.values() for column in rule_set.columns
    )
    labels = [
        struct(
            lit(name).alias("rule_set"),
            rule_set.label().alias("strict_label"),
            rule_set.label(relaxed=True).alias("relaxed_label"),
        )
        for name, rule_set in rules.items()
    ]
    return (
        df.groupBy(*input_cols)
        .count()
        .select(inline(array(*labels)), "count")
        .groupBy("rule_set", "strict_label", "relaxed_label")
        .agg(F.sum("count").alias("row_count"))
    )
