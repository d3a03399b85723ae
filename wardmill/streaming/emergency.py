"""Streaming jobs for emergency department visit counts and medication order matching."""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lit,
    shiftright,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardmill.clinical.events import is_buprenorphine_order, is_naloxone_order
from wardmill.functions.clock import calendar_year, whole_minutes_between
from wardmill.functions.rules import all_not_null
from wardmill.session import cached
from wardmill.sources.schemas import DATE, INTEGER, TEXT, TIME, schema_of
from wardmill.sources.sinks import read_stored
from wardmill.sources.stored_table import StoredTable
from wardmill.streaming.feeds import (
    StreamingJob,
    deduplicate_stream,
    deduplicate_locally,
)

COUNTS = ("visit_count", "overdose_count", "hospitalized_count")
COUNTS_SCHEMA = schema_of(
    visit_date=DATE, **dict.fromkeys(COUNTS, INTEGER), year=INTEGER
)

# Encounters whose ids differ only in these low-order bits share a state key. With sequential ids,
# a batch updates few keys and each Python call handles hundreds of encounters.
BLOCK_BITS = 10

MATCH_SCHEMA = schema_of(
    pat_enc_csn_id=INTEGER,
    emer_adm_date=TIME,
    order_inst=TIME,
    atc_code=TEXT,
    minutes_to_order=INTEGER,
)


def count_changes(encounters: DataFrame) -> DataFrame:
    """Convert a stream of encounter versions into deltas to ``COUNTS`` per ``visit_date``."""
    is_visit = all_not_null("emer_adm_date")
    state_exprs = {
        "pat_enc_csn_id": col("pat_enc_csn_id"),
        "loaded_day": unix_date("loaded_at"),
        "visit_day": unix_date(to_date("emer_adm_date")),
        "visit_count": is_visit,
        "overdose_count": is_visit & col("rsn_for_visit_list").rlike("(?i)overdose"),
        "hospitalized_count": is_visit & all_not_null("inp_adm_date"),
    }
    state_columns = list(state_exprs)
    count_columns = list(COUNTS)

    def update_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        stored = dict(zip(state_columns, state.get)) if state.exists else None
        latest = previous = pd.DataFrame(stored, columns=state_columns, dtype="int64")
        for batch in batches:
            latest = pd.concat([latest, batch[state_columns]]).sort_values("loaded_day")
            latest = latest.drop_duplicates("pat_enc_csn_id", keep="last")
        state.update(tuple(latest[name].tolist() for name in state_columns))
        retractions = previous.assign(
            **{name: -previous[name] for name in count_columns}
        )
        deltas = (
            pd.concat([latest, retractions]).groupby("visit_day")[count_columns].sum()
        )
        yield deltas[deltas.any(axis=1)].reset_index()

    updates = encounters.where(all_not_null("pat_enc_csn_id")).select(
        [
            coalesce(expr.cast("long"), lit(0)).alias(name)
            for name, expr in state_exprs.items()
        ]
    )
    return (
        deduplicate_locally(updates, ["pat_enc_csn_id", "loaded_day"])
        .withColumn("block", shiftright("pat_enc_csn_id", BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            outputStructType=", ".join(
                f"{name} long" for name in ["visit_day", *count_columns]
            ),
            stateStructType=", ".join(f"{name} array<long>" for name in state_columns),
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(date_from_unix_date("visit_day").alias("visit_date"), *count_columns)
    )


class EmergencyDailyCounts(StreamingJob):
    """Maintain daily counts of emergency visits, suspected overdoses and inpatient admissions.

    The state holds only the contribution of each encounter's latest version. When a newer version
    arrives, the old contribution is subtracted and the new one added, so the cost of a batch does
    not grow with the history already processed.
    """

    feeds = ("encounters",)

    def start(self, encounters: DataFrame) -> StreamingQuery:
        deltas = count_changes(encounters)
        return self._launch(
            deltas.writeStream.outputMode("update").foreachBatch(self._apply)
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("year")

    @property
    def _table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output_dir}/daily_counts", COUNTS_SCHEMA, "year"
        )

    def _apply(self, deltas: DataFrame, batch_id: int) -> None:
        daily_deltas = (
            deltas.groupBy("visit_date")
            .agg(*[F.sum(name).alias(name) for name in COUNTS])
            .withColumn("year", calendar_year("visit_date"))
        )
        with cached(daily_deltas):
            # Count first, even on a retry: Spark commits state only if the batch is fully consumed.
            if daily_deltas.count() == 0 or self._table.has_merged(batch_id):
                return
            totals = (
                self._table.read_for_update()
                .join(daily_deltas, "visit_date", "left_semi")
                .unionByName(daily_deltas)
                .groupBy("visit_date", "year")
                .agg(*[F.sum(name).alias(name) for name in COUNTS])
                .where(col("visit_count") > 0)
            )
            self._table.merge(
                daily_deltas.select("visit_date", "year"), totals, batch_id
            )


class EmergencyOrderMatch(StreamingJob):
    """Report buprenorphine and naloxone orders placed in the 24 hours after an emergency admission.

    Either feed may arrive first. Both are deduplicated before the stream-stream join, so each match
    is written once. The calendar day is part of the join key, so an encounter id with a long
    history is distributed across tasks and compared only with rows close in time.
    """

    feeds = ("encounters", "medications")

    def start(self, encounters: DataFrame, medications: DataFrame) -> StreamingQuery:
        visit_key = ["pat_enc_csn_id", "emer_adm_date"]
        order_key = ["pat_enc_csn_id", "order_inst", "atc_code"]
        visits = encounters.where(all_not_null(*visit_key)).select(*visit_key)
        is_target_drug = is_buprenorphine_order() | is_naloxone_order()
        drug_orders = medications.where(
            is_target_drug & all_not_null(*order_key)
        ).select(*order_key)

        admitted_at = col("emer_adm_date")
        ordered_at = col("order_inst")
        join_days = array(to_date(admitted_at), to_date(admitted_at) + 1)
        admissions = deduplicate_stream(visits, visit_key).withColumn(
            "day", explode(join_days)
        )
        orders = deduplicate_stream(drug_orders, order_key).withColumn(
            "day", to_date(ordered_at)
        )
        matches = (
            admissions.join(orders, ["pat_enc_csn_id", "day"])
            .where(ordered_at.between(admitted_at, admitted_at + timedelta(hours=24)))
            .withColumn(
                "minutes_to_order", whole_minutes_between("emer_adm_date", "order_inst")
            )
            .select(*MATCH_SCHEMA.names)
        )
        return self._launch(
            matches.writeStream.format("parquet").option("path", self._path)
        )

    def result(self) -> DataFrame:
        return read_stored(self.spark, self._path, MATCH_SCHEMA)

    @property
    def _path(self) -> str:
        return f"{self.output_dir}/matches"
