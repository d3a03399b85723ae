"""Grouping of intervals into runs (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def number_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    split_at: timedelta | int,
) -> DataFrame:
    """Number the runs of overlapping or nearby intervals within each key, starting at 1.

    Adds ``reach``, the maximum end of the key's preceding intervals, and ``run_no``. A new run
    begins when an interval starts at least ``split_at`` after ``reach``. For date columns, pass
    ``split_at`` as a number of days.

    Each key's intervals are sorted in one task, so callers should pre-aggregate them to a fixed
    number per calendar day.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = col("reach").isNull() | (col(start_col) >= col("reach") + split_at)
    run_no = count_if(is_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return intervals.withColumn("reach", max_prior_end).withColumn("run_no", run_no)
