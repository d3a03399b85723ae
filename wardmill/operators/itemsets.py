"""Frequent itemset mining with a maximum itemset size.

Spark ML's FP-growth has no size limit, so a few large, similar baskets make it enumerate every
subset of their shared items. This module extends only frequent itemsets, by one item per pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from wardmill.operators.groups import union_all
from wardmill.session import materialize


def frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_support_pct: int, min_baskets: int
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` items.

    ``basket_items`` has ``basket`` and ``item`` columns. An itemset must appear in at least
    ``min_support_pct`` percent of baskets and at least ``min_baskets`` baskets. Returns the sorted
    ``items``, ``basket_count``, ``support`` and ``lift``, the ratio of support to the support
    expected if the items were independent.

    Infrequent items are pruned before baskets are collected into arrays. This bounds the array
    length by the mean basket size divided by the minimum support, however large a basket is.
    Identical baskets are then deduplicated and weighted by their count.
    """
    basket_items = materialize(
        basket_items.select("basket", "item").distinct(), "holdings"
    )
    total_baskets = basket_items.select("basket").distinct().count()
    is_frequent = (col("count") >= min_baskets) & (
        col("count") * 100 >= total_baskets * min_support_pct
    )
    support = try_divide("count", lit(total_baskets))

    frequent_items = materialize(
        basket_items.groupBy("item").count().where(is_frequent), "item_sets"
    )
    baskets = (
        basket_items.join(frequent_items, "item")
        .groupBy("basket")
        .agg(
            sort_array(collect_list(struct("item", support.alias("support")))).alias(
                "rest"
            )
        )
        .where(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("weight"))
    )
    empty_itemset = array().cast(
        f"array<{basket_items.schema['item'].dataType.simpleString()}>"
    )
    seeds = materialize(baskets, "baskets").withColumns(
        {"items": empty_itemset, "chance": lit(1.0)}
    )

    candidates = _extend_itemsets(seeds)
    frequent_dfs = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        candidate_counts = candidates.groupBy("items", "chance").agg(
            F.sum("weight").alias("count")
        )
        frequent_dfs.append(
            materialize(candidate_counts.where(is_frequent), "item_sets")
        )
        candidates = candidates.join(frequent_dfs[-1], "items", "left_semi")
    return union_all(frequent_dfs).select(
        "items",
        col("count").alias("basket_count"),
        support.alias("support"),
        (support / col("chance")).alias("lift"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each later item in its basket, avoiding duplicate candidates."""
    return itemsets.select("*", posexplode("rest").alias("place", "next")).select(
        "weight",
        concat("items", array("next.item")).alias("items"),
        (col("chance") * col("next.support")).alias("chance"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
    )
