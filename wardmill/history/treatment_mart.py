"""Incremental updates of the stored treatment mart, using only new batches."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, year

from wardmill.clinical.events import is_emergency, is_treatment
from wardmill.functions.clock import midnight
from wardmill.functions.rules import all_not_null
from wardmill.marts import treatment
from wardmill.operators.groups import union_all
from wardmill.operators.skew import lookup
from wardmill.session import materialize
from wardmill.sources.schemas import SCHEMAS
from wardmill.sources.sinks import empty_table, read_stored_or_empty, replace_table
from wardmill.sources.stored_table import StoredTable
from wardmill.staging.models import (
    stage_encounters,
    stage_medication_orders,
    stage_patients,
)

_ID_COLUMN = "pat_enc_csn_id"
REPORTED_COLUMNS = ("appt_status_nm", "emer_adm_date", "bup_previous_time")


@dataclass(frozen=True)
class IncrementalMart:
    """The mart in ``<folder>/mart``, plus the minimal input state needed for later updates.

    The state consists of the last-used patient profiles and two append-only logs: treatment clinic
    appointments, and events (visits and orders). The logs are partitioned by year and may contain
    duplicates. State is written after the mart, so an interrupted update can be retried with the
    same batch.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def table(self) -> StoredTable:
        """The stored mart table."""
        empty_inputs = [
            empty_table(self.spark, SCHEMAS[name]) for name in treatment.RAW_INPUTS
        ]
        schema = treatment.build_mart_from_raw(*empty_inputs, date.min).schema
        return StoredTable(
            self.spark, f"{self.folder}/mart", schema, "year", "appt_time"
        )

    def update(
        self,
        encounters: DataFrame,
        medications: DataFrame,
        patients: DataFrame,
        bridge_enrollment: DataFrame,
        run_date: date,
    ) -> DataFrame:
        """Merge a batch into the mart and return the inserted and updated rows.

        ``encounters`` and ``medications`` may be incremental; the other two must be full snapshots.
        Each input is read once. Only appointments that the batch can affect are recomputed, and
        only month partitions with actual changes are rewritten.
        """
        staged = stage_encounters(encounters.where(is_treatment() | is_emergency()))
        staged = materialize(staged, "delivery")
        appts = treatment.treatment_appointments(staged).where(
            all_not_null("pat_id", "appt_time")
        )
        events = treatment.care_events(staged, stage_medication_orders(medications))
        events = materialize(events, "delivery")
        profiles = treatment.patient_profiles(
            stage_patients(patients, run_date), bridge_enrollment
        )
        profiles = materialize(profiles, "profiles")

        states = materialize(
            appts.union(self._overtaken(appts, events, profiles)), "states"
        )
        existing = self.table.read_for_update().join(
            states.select(_ID_COLUMN).distinct(), _ID_COLUMN, "left_semi"
        )
        existing = materialize(existing, "stored")
        # Events are never deleted, so of an appointment's previous states, only the one retained
        # in the mart needs to be reconsidered.
        states = states.union(existing.select(*states.columns))
        event_history = materialize(self._events_before(states, events), "events")
        recomputed = treatment.enrich_appointments(states, event_history, profiles)

        row_struct = struct(*self.table.schema.names)
        compared = recomputed.select(_ID_COLUMN, row_struct.alias("new")).join(
            existing.select(_ID_COLUMN, row_struct.alias("old")), _ID_COLUMN, "left"
        )
        changes = materialize(
            compared.where(~col("new").eqNullSafe(col("old"))), "changes"
        )
        is_update = col("old").isNotNull()
        updated_keys = changes.where(is_update).select(
            _ID_COLUMN, "old.year", "old.appt_time"
        )
        self.table.merge(remove=updated_keys, add=changes.select("new.*"))
        self._append("appointments", appts, "appt_time")
        self._append("events", events, "event_time")
        replace_table(profiles, f"{self.folder}/profiles")
        return changes.select(
            _ID_COLUMN,
            when(is_update, "update").otherwise("insert").alias("change_type"),
            "new.pat_id",
            *[f"new.{name}" for name in REPORTED_COLUMNS],
            *[col(f"old.{name}").alias(f"old_{name}") for name in REPORTED_COLUMNS],
        )

    def _overtaken(
        self, appts: DataFrame, events: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Return logged appointments that follow a new event or whose patient profile changed."""
        old_profiles = read_stored_or_empty(
            self.spark, f"{self.folder}/profiles", profiles.schema
        )
        changed = (
            profiles.join(
                old_profiles.withColumnRenamed("profile", "known"), "pat_id", "full"
            )
            .where(~col("profile").eqNullSafe(col("known")))
            .select("pat_id", midnight(date.min).alias("event_time"))
        )
        min_time = F.min("event_time").alias("since")
        cutoffs = materialize(
            union_all([events, changed]).groupBy("pat_id").agg(min_time), "news"
        )
        (min_year,) = cutoffs.agg(F.min(year("since"))).first()
        logged = self._logged("appointments", appts).where(
            col("log_year") >= lit(min_year)
        )
        stale = lookup(logged, cutoffs, "pat_id", [_ID_COLUMN], "inner").where(
            "appt_time > since"
        )
        return stale.select(*appts.columns)

    def _events_before(self, states: DataFrame, events: DataFrame) -> DataFrame:
        """Return the event history of the patients in ``states``.

        Events before a patient's earliest appointment in ``states`` are aggregated into one row.
        """
        start_times = states.groupBy("pat_id").agg(F.min("appt_time").alias("start"))
        history = self._logged("events", events).drop("log_year").union(events)
        time_key = when(col("event_time") >= col("start"), col("event_time"))
        # Spark can split a skewed join partition only if both sides come from a shuffle and the
        # next step does not reuse its partitioning, so materialize the start times and group by a
        # struct.
        return (
            history.join(materialize(start_times, "starts"), "pat_id")
            .groupBy(struct("pat_id", time_key))
            .agg(*[F.max(name).alias(name) for name in events.columns])
            .select(*events.columns)
        )

    def _logged(self, log_name: str, template: DataFrame) -> DataFrame:
        schema = template.withColumn("log_year", lit(0)).schema
        return read_stored_or_empty(self.spark, f"{self.folder}/{log_name}", schema)

    def _append(self, log_name: str, df: DataFrame, timestamp_col: str) -> None:
        log_rows = df.withColumn("log_year", year(timestamp_col)).hint(
            "rebalance", "log_year"
        )
        log_rows.write.parquet(
            f"{self.folder}/{log_name}", mode="append", partitionBy="log_year"
        )
