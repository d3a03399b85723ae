"""Apply Python transforms to text in size-bounded Arrow batches, producing new rows or columns."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times the size of a slice, and should fit in the CPU cache.
SLICE_BYTES = 256 * 1024

# Takes a slice of rows and returns the output columns as lists or arrays.
BatchTransform = Callable[[pa.RecordBatch], Iterable]


def sanitize_text(column: str = "text") -> Column:
    """Normalize operator input, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def map_slices(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each slice of ``df``, which must have a ``text`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(transform(batch), arrow_schema)
            for batch in slice_batches(batches, slice_bytes)
        )

    return df.mapInArrow(transform_batches, schema)


def annotate(
    df: DataFrame, transform: BatchTransform, schema: str, column: str = "text"
) -> DataFrame:
    """Add the columns that ``transform`` computes for each row. Only the text is sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_annotations(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(pa.record_batch({"text": text}) for text in texts):
            yield _to_record_batch(transform(batch), arrow_schema).to_struct_array()

    result = compute_annotations(sanitize_text(column))
    return df.withColumns({name: result[name] for name in spark_schema.names})


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``slice_bytes`` plus one row's text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
