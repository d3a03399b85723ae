"""Column profiles by year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim, when
from pyspark.sql.types import DataType

from wardmill.functions.clock import calendar_year
from wardmill.operators.groups import union_all
from wardmill.sources.schemas import TEXT


def column_profile(df: DataFrame, date_col: str) -> DataFrame:
    """Count nulls, blanks and distinct values for each column, by year of ``date_col``.

    Grouping by year, column and value lets partial aggregation combine repeated values before the
    shuffle and spreads high-cardinality columns across tasks. Columns of the same data type share
    one scan and aggregation, so no casts are needed.
    """
    dtypes = dict.fromkeys(field.dataType for field in df.schema)
    profile = union_all(
        _profile_columns_of_type(df, date_col, dtype) for dtype in dtypes
    )
    return profile.withColumn("null_share", col("null_count") / col("row_count"))


def _profile_columns_of_type(
    df: DataFrame, date_col: str, dtype: DataType
) -> DataFrame:
    columns = [field.name for field in df.schema if field.dataType == dtype]
    value, count = col("value"), col("count")
    is_blank = trim(value) == "" if dtype == TEXT else lit(False)
    return (
        df.withColumn("_year", calendar_year(date_col))
        .unpivot("_year", columns, "column_name", "value")
        .groupBy("_year", "column_name", "value")
        .count()
        .groupBy(col("_year").alias("year"), "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(is_blank, count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
        )
    )
