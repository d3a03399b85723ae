"""Tests for generic operators against brute-force results on data with skew, ties and nulls."""

import operator
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    count_column_scans,
    make_df,
)
from wardmill.operators.graph import connected_components, page_rank
from wardmill.operators.groups import max_row_per_key, top_per_group
from wardmill.operators.itemsets import frequent_itemsets
from wardmill.operators.skew import lookup
from wardmill.operators.subtotals import count_with_subtotals
from wardmill.operators.timeline import (
    _fold_within,
    asof_join,
    fold_events,
    latest_within,
    with_previous,
)
from wardmill.session import materialize


def timeline(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    times = [datetime(2021, 3, 12) + timedelta(hours=6 * step) for step in range(40)]
    return [
        (rng.choice(["hot", "hot", "a", "b", f"only {seed}", None]), time, row_id)
        for row_id, time in enumerate(rng.choices([*times, None, None], k=size))
    ]


@pytest.mark.parametrize(
    ("forward", "inclusive", "reaches"),
    [
        (False, False, operator.lt),
        (False, True, operator.le),
        (True, False, operator.gt),
        (True, True, operator.ge),
    ],
)
def test_asof_joins_and_running_sums_match_brute_force(
    spark, forward, inclusive, reaches
):
    left_rows = timeline(1, 80)
    event_rows = timeline(2, 120)
    df = make_df(spark, "key string, at timestamp_ntz, id long", left_rows)
    events = make_df(spark, "key string, time timestamp_ntz, value long", event_rows)
    expected_nearest, expected_sums = [], []
    for key, as_of, row_id in left_rows:
        candidates = [
            (time, value) for k, time, value in event_rows if key and k == key and time
        ]
        matches = [
            (time, value)
            for time, value in candidates
            if as_of and reaches(time, as_of)
        ]
        expected_nearest.append(
            (row_id, (min if forward else max)(matches)[1] if matches else None)
        )
        expected_sums.append(
            (row_id, sum(value for _, value in matches) if matches else None)
        )

    joined = asof_join(df, events, "key", "at", "time", "event", forward, inclusive)
    assert collect_sorted_rows(joined.select("id", "event.value")) == expected_nearest
    running_sums = fold_events(
        df,
        events,
        "key",
        "at",
        "time",
        {"value": F.sum},
        forward,
        inclusive,
        rows_per_shard=2,
    )
    assert collect_sorted_rows(running_sums, "id", "value") == expected_sums


@pytest.mark.parametrize("hours", [0, 12, 54])
def test_latest_within_lookback_matches_brute_force(spark, hours):
    left_rows = [row for row in timeline(1, 80) if None not in row]
    event_rows = timeline(2, 40)
    df = make_df(spark, "key string, at timestamp_ntz, id long", left_rows)
    events = make_df(spark, "key string, time timestamp_ntz, value long", event_rows)
    lookback, expected = timedelta(hours=hours), []
    for key, as_of, row_id in left_rows:
        candidates = [
            (time, value) for k, time, value in event_rows if k == key and time
        ]
        matches = [
            (time, value)
            for time, value in candidates
            if as_of - lookback <= time <= as_of
        ]
        expected.append((row_id, max(matches)[1] if matches else None))
    result = latest_within(df, events, "key", "at", "time", "event", lookback)
    assert collect_sorted_rows(result.select("id", "event.value")) == expected


def test_fold_events_splits_skewed_day_without_replicating_events_to_every_shard(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "1 AS key",
        "TIMESTAMP_NTZ '2021-03-14' + id * INTERVAL 4.000001 SECOND AS time",
    )
    events = df.select("key", "time", lit(1).alias("earlier"))
    with patch("wardmill.operators.timeline._fold_within", wraps=_fold_within) as spy:
        running_counts = fold_events(
            df, events, "key", "time", "time", {"earlier": F.sum}, rows_per_shard=500
        )
    assert collect_sorted_rows(running_counts, "id", "earlier") == [
        (n, n or None) for n in range(20_000)
    ]
    window_input, partition_cols = spy.call_args.args[:2]
    shard_sizes = [
        row["count"] for row in window_input.groupBy(*partition_cols).count().collect()
    ]
    assert max(shard_sizes) < 1_100 and sum(shard_sizes) < 3 * 20_000 + 100


def test_fold_events_skips_daily_aggregates_for_short_histories(spark):
    df = spark.range(2_000).selectExpr(
        "id",
        "id % 100 AS key",
        "TIMESTAMP_NTZ '2015-01-01' + id * INTERVAL 1 DAY AS time",
    )
    events = df.select("key", "time", lit(1).alias("earlier"))
    with patch("wardmill.operators.timeline._fold_within", wraps=_fold_within) as spy:
        running_counts = fold_events(
            df, events, "key", "time", "time", {"earlier": F.sum}
        )
    assert collect_sorted_rows(running_counts, "id", "earlier") == [
        (n, n // 100 or None) for n in range(2_000)
    ]
    assert spy.call_args.args[0].count() == 2 * 2_000


@pytest.mark.parametrize(("forward", "fold"), [(False, F.max), (True, F.min)])
def test_fold_events_sharded_and_unsharded_results_match(spark, forward, fold):
    df = make_df(spark, "key string, at timestamp_ntz, id long", timeline(1, 80) * 2)
    events = make_df(
        spark, "key string, time timestamp_ntz, value long", timeline(2, 120)
    )
    events = events.withColumn("event", struct("time", "value"))
    labels = make_df(
        spark, "key string, label string", [("hot", "x"), ("a", "y"), (None, "z")]
    )
    args = (df, events, "key", "at", "time", {"event": fold}, forward)
    hot_key_sharded = fold_events(*args, constants=labels, rows_per_shard=70)
    assert_tables_equal(hot_key_sharded, fold_events(*args, constants=labels))


def test_fold_events_constants_match_left_join(spark):
    df = make_df(spark, "key string, at timestamp_ntz, id long", timeline(1, 80))
    events = make_df(
        spark, "key string, time timestamp_ntz, value long", timeline(2, 40)
    )
    labels = make_df(
        spark, "key string, label string", [("hot", "x"), ("z", "y"), (None, "z")]
    )
    result = fold_events(
        df, events, "key", "at", "time", {"value": F.sum}, constants=labels
    )
    assert_tables_equal(result.drop("value"), df.join(labels, "key", "left"))


def test_fold_events_computes_constants_and_per_timestamp_aggregates_once(spark):
    df = make_df(spark, "key string, at timestamp_ntz, id long", timeline(1, 80))
    events = make_df(
        spark, "key string, time timestamp_ntz, value long", timeline(2, 40)
    )
    labels = make_df(spark, "key string, label string", [("hot", "x"), (None, "z")])
    events = materialize(events, "events")
    labels = materialize(labels, "labels")
    labels = labels.groupBy("key").agg(F.max("label").alias("label"))
    result = fold_events(
        df, events, "key", "at", "time", {"value": F.sum}, constants=labels
    )
    # The value column is scanned once for short histories and once for long ones.
    assert count_column_scans(result, "value") == 2
    assert count_column_scans(result, "key") - count_column_scans(result, "time") == 1


def test_with_previous_crosses_day_boundaries(spark):
    history = sorted(row for row in timeline(3, 150) if None not in row)
    expected = [(history[0][2], None)]
    expected += [(b[2], a[2] if a[0] == b[0] else None) for a, b in pairwise(history)]
    df = make_df(spark, "key string, time timestamp_ntz, id long", history)
    result = with_previous(df, ["key"], ["time", "id"], [])
    assert collect_sorted_rows(
        result.select("id", col("previous.id").alias("before"))
    ) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_with_salted_keys_matches_plain_join(spark, how):
    df = make_df(spark, "key string, time timestamp_ntz, id long", timeline(4, 200) * 2)
    lookup_table = make_df(
        spark, "key string, value long", [("hot", 1), ("a", 2), ("z", 3), (None, 4)]
    )
    result = lookup(df, lookup_table, "key", ["id"], how, rows_per_shard=70)
    assert_tables_equal(result, df.join(lookup_table, "key", how))


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: lookup(
            df, df.groupBy("key").count(), "key", ["id"], rows_per_shard=100
        ),
        lambda df: asof_join(df, df, "key", "time", "time", "event"),
        lambda df: with_previous(df, ["key"], ["time"], []),
        lambda df: with_previous(
            df.withColumn("time", lit(0)), ["key"], ["time", "id"], []
        ),
    ],
    ids=["lookup", "as-of join", "previous row", "previous row within one instant"],
)
def test_hot_key_is_distributed_across_partitions(spark, operation):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(20_000).selectExpr(
        "id",
        "id * (id % 2) AS key",
        "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 1 HOUR AS time",
    )
    result = operation(df).withColumn("task", spark_partition_id())
    partition_sizes = Counter(row.task for row in result.collect())
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 2_500


def test_lookup_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", ["id"], "full")


def test_max_row_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark, "key long, a long, b long", [(1, None, 9), (1, 2, None), (1, 1, 5)]
    )
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["a", "b"])) == [
        (1, 2, None)
    ]
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["a"], by=[col("b")])) == [
        (1, None)
    ]


def test_top_per_group_aggregates_entire_group_including_null_key(spark):
    df = make_df(
        spark, "key long, value long", [(None, 3), (None, 1), (None, 2), (7, 5)]
    )
    result = top_per_group(df, ["key"], ["value"], 2, "rank", {"size": F.count("*")})
    assert collect_sorted_rows(result) == [
        (None, 1, 1, 3),
        (None, 2, 2, 3),
        (7, 5, 1, 1),
    ]


def test_subtotals_count_distinct_values_and_differ_from_null_groups(spark):
    df = make_df(
        spark, "place string, who long", [("a", 1), ("a", 1), (None, 1), (None, None)]
    )
    cube = count_with_subtotals(df, ["place"], "who")
    assert collect_sorted_rows(
        cube, "subtotal_id", "place", "row_count", "distinct_count"
    ) == [
        (0, None, 2, 1),
        (0, "a", 2, 1),
        (1, None, 4, 1),
    ]


@pytest.mark.parametrize(
    "rows_per_shard", [10_000, 100], ids=["whole nodes", "split hub"]
)
def test_connected_components_handles_chains_stars_and_cycles(spark, rows_per_shard):
    shuffled_nodes = random.Random(5).sample(range(1000, 1100), 100)
    subgraphs = [
        list(pairwise(range(100))),
        list(pairwise(shuffled_nodes)),
        [(2999, leaf) for leaf in range(2000, 2500)],
        [(3001, 3002), (3002, 3003), (3003, 3001), (3002, 3001), (3003, 3003)],
    ]
    edges = [edge for subgraph in subgraphs for edge in subgraph] + [(4000, 4000)]
    components = [
        {node for edge in subgraph for node in edge} for subgraph in subgraphs
    ]
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    graph = make_df(spark, "src long, dst long", edges)
    assert collect_sorted_rows(connected_components(graph, rows_per_shard)) == expected


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5), (4, 0, 1)],
        [(0, leaf, leaf) for leaf in range(1, 30)],
    ],
    ids=["cycle", "dead ends"],
)
def test_page_rank_matches_linear_system_solution(spark, edges):
    num_nodes = 1 + max(max(src, dst) for src, dst, _ in edges)
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    scores = page_rank(make_df(spark, "src long, dst long, weight long", edges))
    assert [score for _, score in collect_sorted_rows(scores)] == pytest.approx(
        expected, abs=1e-9
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(6)
    baskets = [
        set(rng.choices("aaabbbccdefghijk", k=rng.randint(1, 7))) for _ in range(99)
    ]
    baskets.append(set("abcdefghijklmnopqrstuvwxyz"))
    counts = Counter(
        s for b in baskets for n in (2, 3) for s in combinations(sorted(b), n)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    itemsets = frequent_itemsets(
        make_df(spark, "basket long, item string", basket_items), 3, 5, 2
    )
    assert collect_sorted_rows(itemsets, "items", "basket_count") == sorted(
        (list(items), count) for items, count in counts.items() if count >= 5
    )
