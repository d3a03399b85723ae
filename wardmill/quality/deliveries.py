"""Audits of late-arriving data, encounter corrections and the resulting patient ID mismatches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wardmill.clinical.events import current_encounters
from wardmill.functions.clock import calendar_year
from wardmill.functions.rules import all_not_null
from wardmill.ingest.tables import CopiedTable
from wardmill.operators.groups import union_all
from wardmill.operators.skew import lookup

_ID = "pat_enc_csn_id"


def delivery_lags(
    df: DataFrame, table: CopiedTable, threshold_days: Sequence[int] = (7, 30, 90, 365)
) -> DataFrame:
    """Count dated rows by event year, in total and loaded within each of ``threshold_days``.

    Past years show how long late data keeps arriving, and thus how incomplete recent counts are.
    """
    event_time = expr(table.dated_by)
    lag_days = datediff("loaded_at", event_time).cast("long")
    return (
        df.where(event_time.isNotNull())
        .groupBy(
            lit(table.name).alias("table_name"), calendar_year(event_time).alias("year")
        )
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(lag_days <= days).alias(f"within_{days}d")
                for days in threshold_days
            ],
            F.max(lag_days).alias("longest_lag_days"),
        )
    )


def encounter_corrections(encounters: DataFrame) -> DataFrame:
    """For each column, count the encounter updates that filled, cleared or changed its value."""
    columns = [name for name in encounters.columns if name not in (_ID, "loaded_at")]
    # Corrections are rare, so find their IDs with a two-column scan before reading full rows.
    corrected_ids = (
        encounters.groupBy(_ID)
        .agg((F.min("loaded_at") < F.max("loaded_at")).alias("is_corrected"))
        .where("is_corrected")
    )
    version_window = Window.partitionBy(_ID).orderBy("loaded_at")
    revisions = (
        lookup(encounters, corrected_ids, _ID, [spark_partition_id()], how="left_semi")
        .distinct()
        .withColumn("before", lag(struct(*columns)).over(version_window))
        .where(all_not_null("before"))
    )
    change_types = [
        when(col(f"before.{name}").isNull() & all_not_null(name), "filled")
        .when(all_not_null(f"before.{name}") & col(name).isNull(), "cleared")
        .when(col(f"before.{name}") != col(name), "changed")
        .alias(name)
        for name in columns
    ]
    return (
        revisions.select(*change_types)
        .unpivot([], columns, "column_name", "kind")
        .groupBy("column_name")
        .agg(
            count("*").alias("correction_count"),
            *[
                count_if(col("kind") == k).alias(k)
                for k in ("filled", "cleared", "changed")
            ],
        )
    )


def patient_mismatches(
    encounters: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows whose patient ID differs from their encounter's current one, by table and encounter.

    These rows attribute a diagnosis, order or score to the wrong patient. One cause is an
    encounter being reassigned to the correct patient without updating its child records.
    """
    child_records = union_all(
        df.select(lit(name).alias("table_name"), _ID, "pat_id")
        for name, df in tables.items()
    )
    child_counts = (
        child_records.where(all_not_null(_ID, "pat_id"))
        .groupBy("table_name", _ID, "pat_id")
        .agg(count("*").alias("row_count"))
    )
    encounter_patients = current_encounters(
        encounters, col("pat_id").alias("encounter_pat_id")
    )
    return (
        lookup(child_counts, encounter_patients, _ID, ["pat_id"], how="inner")
        .where(col("pat_id") != col("encounter_pat_id"))
        .select("table_name", _ID, "pat_id", "encounter_pat_id", "row_count")
    )
