"""Test benchmark containment search against a brute-force comparison of all documents and items."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, make_df
from wardmill.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)

ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize(("min_percent", "block_entries"), [(80, 10**6), (40, 3000)])
def test_containment_search_matches_brute_force(spark, min_percent, block_entries):
    rng = random.Random(1)
    items = [
        prose(1000 + seed, rng.choice([5, 6, 9, 14, 30, 60, 200])) for seed in range(40)
    ]

    def make_item_variant(doc_id: int) -> str:
        item = items[doc_id % len(items)]
        words = item.split()
        midpoint = len(item.split()) // 2
        split_item = [
            *words[: midpoint + 2],
            prose(5000 + doc_id, 300),
            *words[midpoint - 2 :],
        ]
        variants = [
            item,
            item.upper().replace(" ", " ,\n"),
            replace_random_words(item, 1, doc_id),
            " ".join(split_item),
        ]
        return rng.choice([*variants, " ".join(words[:midpoint]), ""])

    sizes = [rng.choice([0, 50, 5000]) for _ in range(120)]
    texts = [
        f"{prose(n, size)} {make_item_variant(n)} {prose(500 + n, size)}"
        for n, size in enumerate(sizes)
    ]
    benchmark_shingles = list(map(shingle_set, items))
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingle_set, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if 100 * len(item_shingles & doc_shingles) >= min_percent * len(item_shingles)
    ]
    benchmark = make_df(spark, ITEM_SCHEMA, enumerate(items))
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark, 5, min_percent, block_entries
    )
    assert len(expected) > 50
    assert collect_sorted_rows(matches.drop("containment")) == expected


def test_handles_edge_case_rows(spark):
    item = prose(1, 20)
    rows = [
        (0, None),
        (1, ""),
        (2, item),
        (2, item),
        (3, "too short " + prose(2)),
        (None, item),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, f"{prose(3, 100_000)} {item}")])
    )
    items = [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "too short")]
    benchmark = with_conflicting_columns(make_df(spark, ITEM_SCHEMA, items))
    matches = find_benchmark_matches(docs, benchmark)
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (doc_id, item_id) for doc_id in (None, 2, 4) for item_id in (None, 7)
    ]
    assert collect_sorted_rows(
        flag_contaminated(docs, matches), "doc_id", "contaminated", "item_ids"
    ) == [
        (None, None, []),
        (0, False, []),
        (1, False, []),
        *[(2, True, [7])] * 2,
        (3, False, []),
        (4, True, [7]),
    ]
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns and collect_sorted_rows(
        clean_docs, "doc_id"
    ) == [(0,), (1,), (3,)]
    assert find_benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_matches(docs, benchmark.where("item_id > 7")).count() == 0
