"""Running aggregates and as-of joins that never sort a long history in one task.

Joining each row to all of a patient's earlier events is quadratic in the history length, and a
window partitioned by patient puts the whole history in one task. Instead, long histories are
bucketed by day, with the bucket ID in ``_section``:

1. each day is reduced to one summary row, with partial aggregation before the shuffle;
2. a window over the summaries, at most one row per calendar day, gives each day's prefix aggregate;
3. a window within each day continues from that prefix aggregate.

The cost is linear in the number of rows. A day with many events is split into as many smaller time
buckets as needed. A bucket with many query rows (the rows being enriched), such as at a
placeholder timestamp, is also salted.

Short histories use a single window. They have about as many days as rows, so daily summaries
would not shrink them, and the aggregation would hold all of a task's rows in memory.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    expr,
    floor,
    hour,
    isnull,
    lit,
    minute,
    monotonically_increasing_id,
    second,
    struct,
    to_date,
    unix_date,
    when,
)

from wardmill.functions.rules import all_not_null
from wardmill.operators.groups import union_all
from wardmill.operators.skew import (
    MAX_SHARDS,
    frequent_keys,
    shard_skewed_keys,
    with_shard_count,
)
from wardmill.session import materialize

# An aggregate function that can merge its own partial results: F.sum, F.min or F.max.
Fold = Callable[[str], Column]

# Bucket ID for rows with a null timestamp. Sorts before every day.
_NULL_TIME_SENTINEL = -(2**62)

# Target number of events per bucket of a hot day, and of query rows per shard of a bucket. Events
# are replicated to each shard of their bucket, so on average replicas do not outnumber query rows.
ROWS_PER_DAY_SHARD = 100_000

# Keys whose combined row and event count exceeds this are bucketed by day.
MAX_UNSPLIT_HISTORY = 10_000

SECONDS_PER_DAY = 86_400

# Enough for hash partitioning to distribute equal-sized buckets evenly.
SECTIONS_PER_TASK = 32


def fold_preceding(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Replace each column in ``folds`` with its aggregate over the preceding rows of the same key.

    Rows are sorted by ``bucket`` and then by ``order``. The first row of each key gets null.
    """
    bucketed_df = df.withColumns({"_section": bucket, "_is_row": lit(True)})
    timeline = union_all(
        [bucketed_df, _section_prefix_aggregates(bucketed_df, keys, folds)]
    )
    return _fold_within(timeline, [*keys, "_section"], order, folds).select(*df.columns)


def fold_events(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    folds: Mapping[str, Fold],
    forward: bool = False,
    inclusive: bool = False,
    constants: DataFrame | None = None,
    rows_per_shard: int = ROWS_PER_DAY_SHARD,
) -> DataFrame:
    """Enrich each row with aggregates of its key's earlier events, or later events if ``forward``.

    ``folds`` maps columns of ``events`` to aggregate functions. Events at the row's own timestamp
    are included only if ``inclusive``. Null keys and timestamps never match, and rows without
    matching events get nulls.

    ``constants`` has one row per key. Its other columns are added to all rows of that key, as in a
    left join, but it is unioned with the events to avoid another shuffle of ``df``.
    """
    valid_events = events.where(all_not_null(key, event_time_col))
    history_dfs = [
        df.withColumn("_is_row", lit(True)),
        valid_events.select(
            key,
            col(event_time_col).alias(row_time_col),
            *folds,
            lit(False).alias("_is_row"),
        ),
    ]
    # Exclude constants (one row per key) from the count to avoid computing them twice.
    hot_keys = frequent_keys(
        union_all(history_dfs), [key], min(rows_per_shard, MAX_UNSPLIT_HISTORY)
    )
    if constants is not None:
        history_dfs.append(constants.where(all_not_null(key)))
        folds = {
            **folds,
            **{column: F.max for column in constants.columns if column != key},
        }
    history = union_all(history_dfs)
    counted_df = with_shard_count(history, hot_keys, [key])
    unskewed_df = counted_df.where(col("_shards") == 1).drop("_shards")
    skewed_df = counted_df.where(col("_shards") > 1).drop("_shards")
    timeline = union_all(
        [
            unskewed_df,
            _shard_by_day(skewed_df, key, row_time_col, folds, forward, rows_per_shard),
        ]
    )
    order = [
        desc_nulls_first(row_time_col) if forward else asc_nulls_first(row_time_col),
        asc("_is_row") if inclusive else desc("_is_row"),
    ]
    aggregated_df = _fold_within(timeline, [key, "_section", "_shard"], order, folds)
    return aggregated_df.select(*df.columns, *folds)


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    output_col: str,
    forward: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """Join each row to its key's nearest earlier event, or nearest later event if ``forward``.

    The event is added as the struct ``output_col``, which is null if there is no match. Timestamp
    ties are broken by comparing the event columns in order: a backward join takes the maximum and
    a forward join the minimum.
    """
    packed_events = _with_event_struct(events, key, event_time_col, output_col)
    nearest_agg = {output_col: F.min if forward else F.max}
    return fold_events(
        df,
        packed_events,
        key,
        row_time_col,
        event_time_col,
        nearest_agg,
        forward,
        inclusive,
    )


def latest_within(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    output_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Run a backward, inclusive :func:`asof_join` limited to events within ``lookback``."""
    is_within_lookback = col(output_col)[event_time_col] >= col(row_time_col) - lookback
    joined_df = asof_join(
        df, events, key, row_time_col, event_time_col, output_col, inclusive=True
    )
    return joined_df.withColumn(output_col, when(is_within_lookback, col(output_col)))


def minute_section(time_col: str) -> Column:
    """Return a timestamp's wall-clock minute index, as a bucket for :func:`fold_preceding`."""
    return floor(
        (_day_number(time_col) * SECONDS_PER_DAY + _second_of_day(time_col)) / 60
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` and ``columns`` of the key's preceding row.

    ``order`` must be non-null and unique within each key. Buckets are equal-sized ranges of sorted
    rows rather than days, so even a single hot timestamp is spread across tasks. Row positions are
    materialized because a second sort would sample different range boundaries.
    """
    indexed_df = df.orderBy(*keys, *order).withColumn(
        "_place", monotonically_increasing_id()
    )
    indexed_df = materialize(indexed_df, "sorted")
    num_buckets = SECTIONS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return fold_preceding(
        indexed_df.withColumn("previous", struct(*order, *columns)),
        keys,
        expr(f"_place DIV {indexed_df.count() // num_buckets + 1}"),
        [asc(column) for column in order],
        {"previous": F.max},
    ).drop("_place")


def _shard_by_day(
    history: DataFrame,
    key: str,
    time_col: str,
    folds: Mapping[str, Fold],
    forward: bool,
    rows_per_shard: int,
) -> DataFrame:
    """Split histories by ``_section`` and ``_shard``, adding each group's prefix aggregates."""
    day = _day_number(time_col)
    events = history.where(~col("_is_row"))
    events_by_time = events.groupBy(key, time_col).agg(
        *[agg_fn(c).alias(c) for c, agg_fn in folds.items()]
    )
    hot_days = frequent_keys(events, [key, day], rows_per_shard)

    def assign_buckets(df: DataFrame, is_query_row: bool) -> DataFrame:
        intraday_bucket = floor(
            _second_of_day(time_col) * col("_shards") / SECONDS_PER_DAY
        )
        bucket = coalesce(
            (day * MAX_SHARDS + intraday_bucket) * (-1 if forward else 1),
            lit(_NULL_TIME_SENTINEL),
        )
        counted_df = with_shard_count(df, hot_days, [key, day])
        return counted_df.withColumns(
            {"_section": bucket, "_is_row": lit(is_query_row)}
        ).drop("_shards")

    query_rows = assign_buckets(history.where("_is_row"), True)
    event_rows = assign_buckets(events_by_time, False)
    bucketed_df = union_all([query_rows, event_rows, history.where(isnull("_is_row"))])
    # Order matters: Spark plans a union's first input differently and would not reuse its shuffle.
    context_df = union_all(
        [_section_prefix_aggregates(bucketed_df, [key], folds), event_rows]
    )
    salt_cols = [column for column in history.columns if column not in folds]
    return union_all(
        shard_skewed_keys(
            query_rows, context_df, [key, "_section"], salt_cols, rows_per_shard
        )
    )


def _section_prefix_aggregates(
    bucketed_df: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    """Aggregate all preceding buckets for each bucket with query rows. Null buckets sort first."""
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first("_section"))
    return (
        bucketed_df.groupBy(*keys, "_section")
        .agg(
            F.max("_is_row").alias("_has_rows"),
            *[agg_fn(c).alias(c) for c, agg_fn in folds.items()],
        )
        .withColumns(_aggregate_preceding(window, folds))
        .where("_has_rows")
        .drop("_has_rows")
    )


def _fold_within(
    timeline: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Compute running aggregates within each group and return only the query rows.

    Each group starts from its prefix aggregate, the only entry with a null ``_is_row``.
    """
    window = Window.partitionBy(*group).orderBy(all_not_null("_is_row"), *order)
    return timeline.withColumns(_aggregate_preceding(window, folds)).where("_is_row")


def _aggregate_preceding(
    window: WindowSpec, folds: Mapping[str, Fold]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        column: agg_fn(column).over(preceding_window)
        for column, agg_fn in folds.items()
    }


def _with_event_struct(
    events: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    payload_cols = [
        column for column in events.columns if column not in (key, time_col)
    ]
    return events.withColumn(output_col, struct(time_col, *payload_cols))


def _day_number(time_col: str) -> Column:
    return unix_date(to_date(time_col)).cast("long")


def _second_of_day(time_col: str) -> Column:
    return (hour(time_col) * 60 + minute(time_col)) * 60 + second(time_col)
