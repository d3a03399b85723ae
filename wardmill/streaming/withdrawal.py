"""Streaming sessionization and alerting for withdrawal scores."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    explode,
    expr,
    floor,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from wardmill.clinical.events import extract_valid_scores, get_max_score_per_timestamp
from wardmill.functions.clock import calendar_year, month_start, seconds_since_epoch
from wardmill.operators.intervals import number_runs
from wardmill.operators.timeline import fold_preceding, minute_section
from wardmill.session import cached
from wardmill.sources.monthly_log import MonthlyLog, distinct_months
from wardmill.sources.schemas import DATE, INTEGER, TEXT, TIME, schema_of
from wardmill.sources.stored_table import StoredTable
from wardmill.streaming.feeds import StreamingJob, sized_shuffle_partitions

SCORE_TYPE = IntegerType()
SESSION_SCHEMA = schema_of(
    pat_id=TEXT,
    flo_meas_id=INTEGER,
    session_start=TIME,
    session_end=TIME,
    score_count=INTEGER,
    peak_score=SCORE_TYPE,
    low_score=SCORE_TYPE,
    end_year=INTEGER,
)
READING_SCHEMA = schema_of(
    pat_enc_csn_id=INTEGER, flo_meas_id=INTEGER, recorded_time=TIME, score=SCORE_TYPE
)
ALERT_SCHEMA = schema_of(
    pat_enc_csn_id=INTEGER,
    flo_meas_id=INTEGER,
    recorded_time=TIME,
    score=SCORE_TYPE,
    previous_score=SCORE_TYPE,
    previous_time=TIME,
    day=DATE,
    year=INTEGER,
)

_SERIES_KEY = ["pat_id", "flo_meas_id"]
_ENCOUNTER_DAY_KEY = ["pat_enc_csn_id", "flo_meas_id", "day"]


@dataclass(frozen=True)
class WithdrawalSessions(StreamingJob):
    """Sessionize scores per patient and measure, using ``pause`` as the inactivity gap.

    The stored sessions are the only state. They can be merged without the underlying scores when a
    late score closes the gap between them. Spark's ``session_window`` would need a watermark, which
    drops late rows, and would send all of a patient's scores to one task.
    """

    pause: timedelta = timedelta(hours=8)

    feeds = ("flowsheets",)

    def start(self, flowsheets: DataFrame) -> StreamingQuery:
        scores = extract_valid_scores(flowsheets, "pat_id")
        return self._launch(scores.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        return self._table.read().drop("end_year")

    @property
    def _table(self) -> StoredTable:
        path = f"{self.output_dir}/sessions"
        return StoredTable(
            self.spark, path, SESSION_SCHEMA, "end_year", month_of="session_end"
        )

    def _apply(self, scores: DataFrame, batch_id: int) -> None:
        if self._table.has_merged(batch_id):
            return
        with sized_shuffle_partitions(scores), cached(
            self._pieces(scores)
        ) as partial_sessions:
            time_bounds = partial_sessions.groupBy(*_SERIES_KEY).agg(
                (F.min("session_start") - self.pause).alias("after"),
                (F.max("session_end") + self.pause).alias("before"),
            )
            (first_month,) = time_bounds.agg(F.min(month_start("after"))).first()
            if first_month is None:
                return
            existing = (
                self._table.read_for_update(
                    expr("make_date(end_year, month, 1)") >= first_month
                )
                .join(time_bounds, _SERIES_KEY)
                .where(col("session_end") > col("after"))
                .where(col("session_start") < col("before"))
            )
            with cached(existing), cached(
                self._united(partial_sessions, existing)
            ) as sessions:
                replaced_keys = existing.select(*_SERIES_KEY, "session_end", "end_year")
                self._table.merge(replaced_keys, sessions, batch_id)

    def _pieces(self, scores: DataFrame) -> DataFrame:
        """Pre-aggregate by ``pause``-sized time bucket, as scores in one bucket share a session."""
        bucket = floor(
            seconds_since_epoch("recorded_time") / int(self.pause.total_seconds())
        )
        return (
            scores.groupBy(*_SERIES_KEY, bucket.alias("slot"))
            .agg(
                F.min("recorded_time").alias("session_start"),
                F.max("recorded_time").alias("session_end"),
                count("*").alias("score_count"),
                F.max("score").alias("peak_score"),
                F.min("score").alias("low_score"),
            )
            .drop("slot")
        )

    def _united(self, partial_sessions: DataFrame, existing: DataFrame) -> DataFrame:
        intervals = existing.select(*partial_sessions.columns).union(partial_sessions)
        return (
            number_runs(
                intervals, _SERIES_KEY, "session_start", "session_end", self.pause
            )
            .groupBy(*_SERIES_KEY, "run_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("score_count").alias("score_count"),
                F.max("peak_score").alias("peak_score"),
                F.min("low_score").alias("low_score"),
            )
            .withColumn("end_year", calendar_year("session_end"))
        )


@dataclass(frozen=True)
class WithdrawalAlerts(StreamingJob):
    """Maintain an alert for each reading that is at least ``min_rise`` above the previous one.

    The two readings must be at most ``within`` apart. A new reading can affect only its own alert
    and that of the next reading in that window, so each batch stores its readings and recomputes
    alerts for only the affected days of each encounter.
    """

    min_rise: int = 5
    within: timedelta = timedelta(hours=12)

    feeds = ("flowsheets",)

    def start(self, flowsheets: DataFrame) -> StreamingQuery:
        scores = extract_valid_scores(flowsheets, "pat_enc_csn_id")
        return self._launch(scores.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        return self._table.read().drop("day", "year")

    @property
    def _table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output_dir}/alerts", ALERT_SCHEMA, "year", "day"
        )

    def _apply(self, scores: DataFrame, batch_id: int) -> None:
        log = MonthlyLog(
            self.spark, f"{self.output_dir}/readings", READING_SCHEMA, "recorded_time"
        )
        lookback_days = explode(
            sequence(col("day") - (self.within.days + 1), col("day"))
        )
        with sized_shuffle_partitions(scores), cached(
            get_max_score_per_timestamp(scores)
        ) as incoming:
            days = (
                incoming.withColumn("day", self._days_in_reach())
                .select(*_ENCOUNTER_DAY_KEY)
                .distinct()
            )
            existing = log.read(
                distinct_months(days.withColumn("day", lookback_days), "day")
            )
            # A union uses the session of its first DataFrame, so the micro-batch must come first.
            readings = incoming.unionByName(existing)
            with sized_shuffle_partitions(readings), cached(
                self._alerts_on(days, readings)
            ) as alerts:
                self._table.merge(days.withColumn("year", calendar_year("day")), alerts)
            log.append(incoming)

    def _days_in_reach(self) -> Column:
        time = col("recorded_time")
        return explode(sequence(to_date(time), to_date(time + self.within)))

    def _alerts_on(self, days: DataFrame, readings: DataFrame) -> DataFrame:
        """Compute each day's alerts separately, replicating readings from its lookback window."""
        relevant = readings.withColumn("day", self._days_in_reach()).join(
            days, _ENCOUNTER_DAY_KEY, "left_semi"
        )
        with_previous = fold_preceding(
            get_max_score_per_timestamp(relevant).withColumn(
                "before", struct("recorded_time", "score")
            ),
            _ENCOUNTER_DAY_KEY,
            minute_section("recorded_time"),
            [asc("recorded_time")],
            {"before": F.max},
        )
        return (
            with_previous.withColumn("previous_score", col("before.score"))
            .withColumn("previous_time", col("before.recorded_time"))
            .where(to_date("recorded_time") == col("day"))
            .where(col("score") >= col("previous_score") + self.min_rise)
            .where(col("recorded_time") <= col("previous_time") + self.within)
            .withColumn("year", calendar_year("day"))
        )
