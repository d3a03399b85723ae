"""Selective salting that distributes hot keys across tasks and leaves other keys unsalted.

Adaptive query execution never splits a window partition, and splits a skewed join only when both
sides come directly from a shuffle. Lookup tables here are usually aggregated on the join key and
so already partitioned. Without salting, all rows of the chart shared by unidentified patients
would end up in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SHARD = 10_000

# Caps the broadcast list of hot keys, at 16 bytes each. A key beyond the cap is not salted,
# but accounts for less than 1 / MAX_SPLIT_KEYS of all rows.
MAX_SPLIT_KEYS = 10_000

# Caps the replication factor of a single row.
MAX_SHARDS = 10_000


def shard_skewed_keys(
    df: DataFrame,
    context_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> tuple[DataFrame, DataFrame]:
    """Salt both DataFrames with ``_shard`` so each row still matches all context rows for its key.

    A key with more than ``rows_per_shard`` rows is sharded by a hash of ``spread_by``, and its
    ``context_df`` rows are replicated to each shard. The only overhead for other keys is the count
    that detects hot keys. ``spread_by`` should distinguish rows within a key. For exact duplicates
    in a scan, use ``spark_partition_id()``, which is stable across task retries.
    """
    if any(
        df.schema[name].dataType != context_df.schema[name].dataType for name in keys
    ):
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    hot_keys = frequent_keys(df, keys, rows_per_shard)
    salted_df = with_shard_count(df, hot_keys, keys).select(
        *df.columns, pmod(xxhash64(*spread_by), col("_shards")).alias("_shard")
    )
    replicated_df = with_shard_count(context_df, hot_keys, keys).select(
        *context_df.columns,
        explode(sequence(lit(0), col("_shards") - 1)).alias("_shard"),
    )
    return salted_df, replicated_df


def frequent_keys(
    df: DataFrame, keys: Sequence[Column | str], rows_per_shard: int
) -> DataFrame:
    """Return a bounded table of hot key hashes and shard counts for :func:`with_shard_count`."""
    # Keys are counted by hash. At worst, a collision salts a key unnecessarily.
    num_shards = least(ceil(col("count") / rows_per_shard), lit(MAX_SHARDS))
    return broadcast(
        df.groupBy(xxhash64(*keys).alias("_frequent"))
        .count()
        .where(col("count") > rows_per_shard)
        .orderBy(desc("count"), "_frequent")
        .limit(MAX_SPLIT_KEYS)
        .select("_frequent", num_shards.alias("_shards"))
    )


def with_shard_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Add ``_shards``, the shard count for each row's key, or 1 for keys not in ``hot_keys``."""
    joined_df = df.join(hot_keys, xxhash64(*keys) == col("_frequent"), "left")
    return joined_df.select(*df.columns, coalesce("_shards", lit(1)).alias("_shards"))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return a salted ``df.join(lookup_df, on, how)``. ``lookup_df`` must have one row per key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    salted_df, replicated_df = shard_skewed_keys(
        df, lookup_df, join_keys, spread_by, rows_per_shard
    )
    return salted_df.join(replicated_df, [*join_keys, "_shard"], how).drop("_shard")
