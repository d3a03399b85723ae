"""Helpers for joining per-document results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

MAX_BROADCAST_BYTES = 64 * 2**20
ID_BYTES = 16


def left_join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (one row per ``doc_id``) to ``docs``. Unmatched documents get nulls."""
    result_columns = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_columns).join(results, "doc_id", "left")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = ID_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``MAX_BROADCAST_BYTES``.

    Broadcasting avoids shuffling the document text. Larger DataFrames use a shuffle join.
    """
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    return broadcast(df) if (total_bytes or 0) <= MAX_BROADCAST_BYTES else df
