"""SCD Type 2 history of bridge enrollment, built from full snapshots of an overwritten list.

The history has one row per patient and run of consecutive snapshots with the same state. It is
partitioned by ``valid_to``, so a new snapshot rewrites the open versions and adds one partition of
closed versions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    lag,
    lit,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wardmill.operators.groups import max_row_per_key, union_all
from wardmill.session import cached
from wardmill.sources.schemas import BOOLEAN, DATE, INTEGER, TEXT, TIME, schema_of
from wardmill.sources.stored_table import StoredTable

SCHEMA = schema_of(
    pat_id=TEXT,
    version=INTEGER,
    enroll_status_name=TEXT,
    enroll_start_dt=TIME,
    enroll_end_dt=TIME,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)

# If a snapshot has several rows for a patient, the greatest by these columns, in order, is kept.
STATE_COLUMNS = ("enroll_start_dt", "enroll_status_name", "enroll_end_dt")


def get_history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the enrollment history table at ``path``."""
    return StoredTable(spark, path, SCHEMA, "valid_to")


def get_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the snapshot dates in ascending order. There is at most one snapshot per day."""
    return sorted(day for (day,) in snapshots.select("loaded_at").distinct().collect())


def build_history(snapshots: DataFrame, dates: list[date]) -> DataFrame:
    """Build the history in one pass from the snapshots for ``dates``, which must be sorted."""
    date_array = lit(dates).cast("array<date>")
    position = array_position(date_array, col("loaded_at")).cast("int")
    states = _deduplicate_states(
        snapshots.withColumn("copy_no", position).where("copy_no > 0"), "copy_no"
    )
    patient_window = Window.partitionBy("pat_id").orderBy("copy_no")
    is_unchanged = struct((col("copy_no") - 1).alias("copy_no"), "state").eqNullSafe(
        lag(struct("copy_no", "state")).over(patient_window)
    )
    return (
        states.withColumn("is_new", ~is_unchanged)
        .withColumn("version", count_if("is_new").over(patient_window))
        .groupBy("pat_id", "version", "state")
        .agg(
            element_at(date_array, F.min("copy_no")).alias("valid_from"),
            try_element_at(date_array, F.max("copy_no") + 1).alias("valid_to"),
        )
        .transform(_to_version_rows)
    )


def merge_snapshots(table: StoredTable, snapshots: DataFrame) -> None:
    """Merge snapshots in date order. If the history is empty, build it in one pass."""
    dates = get_snapshot_dates(snapshots)
    last_change_date = _get_last_change_date(table.read_for_update())
    if last_change_date is None:
        table.replace(build_history(snapshots, dates))
        return
    for day in dates:
        if day > last_change_date:
            merge_snapshot(table, snapshots.where(col("loaded_at") == day), day)


def merge_snapshot(
    table: StoredTable, snapshot: DataFrame, snapshot_date: date
) -> None:
    """Merge a full snapshot, closing changed or deleted versions and opening new ones.

    A snapshot that is not newer than the last change in the history is ignored.
    """
    history = table.read_for_update()
    last_change_date = _get_last_change_date(history)
    if last_change_date is not None and snapshot_date <= last_change_date:
        return
    latest = max_row_per_key(
        history.withColumn(
            "open_state", when(col("is_current"), struct(*STATE_COLUMNS))
        ),
        ["pat_id"],
        ["version", "valid_from", "open_state"],
    )
    is_changed = ~col("state").eqNullSafe(col("open_state"))
    with cached(
        _deduplicate_states(snapshot).join(latest, "pat_id", "full").where(is_changed)
    ) as changes:
        expired = changes.where(col("open_state").isNotNull())
        closed = expired.withColumns(
            {"state": col("open_state"), "valid_to": lit(snapshot_date)}
        )
        opened = changes.where(col("state").isNotNull()).withColumns(
            {"version": zeroifnull("version") + 1, "valid_from": lit(snapshot_date)}
        )
        table.merge(
            remove=expired.select("pat_id", lit(None).cast(DATE).alias("valid_to")),
            add=_to_version_rows(union_all([closed, opened])),
        )


def _get_last_change_date(history: DataFrame) -> date | None:
    return history.agg(F.max(coalesce("valid_to", "valid_from"))).first()[0]


def _deduplicate_states(df: DataFrame, *keys: str) -> DataFrame:
    valid_rows = df.where(col("pat_id").isNotNull())
    return valid_rows.groupBy("pat_id", *keys).agg(
        F.max(struct(*STATE_COLUMNS)).alias("state")
    )


def _to_version_rows(runs: DataFrame) -> DataFrame:
    flattened = runs.select(
        "*", "state.*", col("valid_to").isNull().alias("is_current")
    )
    return flattened.select(*SCHEMA.names)
