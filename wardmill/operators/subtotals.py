"""Cubes and rollups with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    getbit,
    lit,
    when,
    zeroifnull,
)

from wardmill.operators.groups import union_all


def count_with_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct_col: str,
    count_conditions: Mapping[str, Column] | None = None,
    nested: bool = False,
) -> DataFrame:
    """Count rows over a cube of the dimensions, or over a rollup if ``nested``.

    Returns ``subtotal_id`` (a bitmask of the aggregated dimensions, with the last dimension as the
    lowest bit), the dimensions, ``distinct_count`` (of ``distinct_col``), ``row_count`` and one
    count per entry in ``count_conditions``. The grand total is included even for empty input.

    ``DataFrame.cube`` would shuffle every row once per grouping set to count distinct values.
    Instead, rows are pre-aggregated per cell and value, then repartitioned by value before being
    exploded into grouping sets, so the exploded rows are never shuffled.
    """
    num_dims = len(dimensions)
    grouping_ids = (
        [2**level - 1 for level in range(num_dims + 1)]
        if nested
        else list(range(2**num_dims))
    )
    conditions = {"row_count": lit(True), **(count_conditions or {})}
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in conditions]
    masked_dimensions = {
        name: when(getbit("subtotal_id", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    counts_per_value = (
        df.groupBy(distinct_col, *dimensions)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .repartition(distinct_col)
        .withColumn("subtotal_id", explode(lit(grouping_ids)))
        .withColumns(masked_dimensions)
        .groupBy(distinct_col, "subtotal_id", *dimensions)
        .agg(*sum_exprs)
    )
    grand_total = df.sparkSession.range(1, numPartitions=1).select(
        lit(grouping_ids[-1]).alias("subtotal_id")
    )
    return (
        union_all([counts_per_value, grand_total])
        .groupBy("subtotal_id", *dimensions)
        .agg(count(distinct_col).alias("distinct_count"), *sum_exprs)
    )
