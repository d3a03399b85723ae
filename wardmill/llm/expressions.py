"""Native column expressions shared by operators that avoid running Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``, so Spark does not re-evaluate it on each use in a lambda."""
    return transform(array(value), body)[0]


def cumulative_sum(numbers: Column) -> Column:
    """Compute the cumulative sums of an integer array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def prefix_scan(values: Column) -> Column:
        max_exponent = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), values, scan_step)

    return let(numbers, prefix_scan)


def find_all(
    text: Column,
    pattern: Column | str,
    group: int = 0,
    measure: Callable[[Column], Column] = length,
) -> Column:
    """Return the leftmost non-overlapping matches as an array of ``(start, end, value)`` structs.

    ``group`` must end where the match ends. Offsets are zero-based, end-exclusive and in the units
    of ``measure``. Spark does not return match positions, so they are derived by rescanning texts
    that have matches for the segments ending at each match and summing the segment lengths.
    """

    def add_offsets(matches: Column) -> Column:
        segment_pattern = format_string(r"\G(?s:.*?)(?:%s)", lit(pattern))
        segments = regexp_extract_all(text, segment_pattern, 0)
        segments = when(size(matches) > 0, segments).otherwise(matches)
        return zip_with(
            matches,
            cumulative_sum(transform(segments, lambda segment: measure(segment))),
            lambda value, end: struct(
                (end - measure(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), group), add_offsets)
