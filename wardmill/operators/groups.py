"""Per-group row selection with map-side reduction before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from wardmill.functions.rules import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    by: Sequence[Column] = (),
) -> DataFrame:
    """Return the keys and ``columns`` of the maximum row for each key.

    Rows are compared on ``by`` and then on ``columns``, nulls lowest, so the result is independent
    of input order. Partial aggregation means each task shuffles only one row per key.
    """
    sort_cols = [column.alias(f"_by_{index}") for index, column in enumerate(by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*sort_cols, *columns)).alias("_greatest"))
        .select(*keys, *[f"_greatest.{column}" for column in columns])
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``rank_col``, with whole-group totals.

    Spark applies the rank limit in every task before the shuffle. Totals are aggregated
    separately, because window functions would move each entire group into one task.
    """
    top_rows = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).where(col(rank_col) <= limit)
    group_totals = df.groupBy(*[col(key).alias(f"_{key}") for key in keys]).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    join_condition = all_of(col(key).eqNullSafe(col(f"_{key}")) for key in keys)
    return top_rows.join(group_totals, join_condition).select(
        *top_rows.columns, *totals
    )
