"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, make_df
from wardmill.llm import near_duplicates
from wardmill.llm.near_duplicates import (
    CHUNK_SYMBOLS,
    CHUNKS,
    GUARANTEED_DISTANCE,
    SYMBOLS,
    drop_near_duplicates,
    group_near_duplicates,
    hamming_groups,
)


def cluster_by_brute_force(texts: list[str], width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and labels[i] != labels[j] and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(("width", "block_weight"), [(4, 250_000), (5, 1500)])
def test_groups_match_brute_force(spark, width, block_weight):
    texts = [
        replace_random_words(prose(seed), 1 + n % 4, n)
        for seed in range(3)
        for n in range(50)
    ]
    texts += [
        prose(0),
        prose(1),
        prose(1),
        "",
        " ",
        "A b",
        "a\tB",
        "É",
        "é",
        "a b c d e",
    ]
    source_words = prose(7, 600).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 500, 10)
    ]
    # Pairs with Jaccard similarity exactly at, or just below, the 0.8 threshold.
    texts += [
        prose(100 + n, width - 1 + size)
        for n in range(60)
        for size in (80, 100 + n % 2)
    ]
    # Texts sharing a template: a pair matches if its unique suffixes total at most 40 words.
    texts += [
        f"{prose(9, width - 1 + 160)} {prose(200 + n, 19 + n % 25)}" for n in range(60)
    ]
    random.Random(0).shuffle(texts)
    groups = group_near_duplicates(
        documents(spark, texts), width, block_weight=block_weight
    )
    assert collect_sorted_rows(groups.drop("n_rows")) == cluster_by_brute_force(
        texts, width
    )


def test_groups_signatures_at_guaranteed_distance_regardless_of_mismatch_positions(
    spark,
):
    rng, rows = random.Random(0), []
    for pair_index in range(200):
        signature = rng.randbytes(SYMBOLS)
        mutated = bytearray(signature)
        for chunk_index in range(CHUNKS):
            has_single_mismatch = (
                pair_index < 150 and chunk_index == pair_index % CHUNKS
            )
            for offset in rng.sample(range(CHUNK_SYMBOLS), 2 - has_single_mismatch):
                mutated[chunk_index * CHUNK_SYMBOLS + offset] ^= rng.randint(1, 255)
        assert sum(
            a != b for a, b in zip(signature, mutated)
        ) == GUARANTEED_DISTANCE + (pair_index >= 150)
        rows += [(2 * pair_index, signature), (2 * pair_index + 1, bytes(mutated))]
    groups = hamming_groups(make_df(spark, "doc_id long, signature binary", rows))
    assert collect_sorted_rows(groups) == [
        (doc_id // 2 * 2, doc_id) for doc_id in range(300)
    ]


def test_block_pairs_are_bounded_and_skip_only_connected_documents(spark):
    rows = [(0, doc_id, 10, doc_id if doc_id >= 990 else 0) for doc_id in range(1000)]
    members = make_df(
        spark, "leader long, doc_id long, weight long, component long", rows
    )
    ids_by_block_pair = defaultdict(set)
    for row in near_duplicates._block_pairs(members, block_weight=500).collect():
        ids_by_block_pair[row.low, row.high].add(row.doc_id)
    assert (
        len(ids_by_block_pair) == 21 and max(map(len, ids_by_block_pair.values())) < 100
    )
    for singleton_id in range(990, 1000):
        assert (
            len(
                set().union(
                    *(ids for ids in ids_by_block_pair.values() if singleton_id in ids)
                )
            )
            == 1000
        )


def test_handles_edge_case_rows(spark):
    prefix = prose(1, 60_000)
    rows = [(0, None), (1, ""), (2, "same"), (2, "same"), (3, "same"), (None, "same")]
    rows += [(4, prefix), (5, f"{prefix} end"), (6, f"{prefix} {prose(2, 30_000)}")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_sorted_rows(deduplicated_docs, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (0, 1, 2, 4, 6)
    ]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_shared_template_alone_does_not_create_candidate_pairs(spark):
    texts = [f"{prose(0, 150)} {prose(seed, 20 + seed % 30)}" for seed in range(1, 151)]
    texts += [
        replace_random_words(texts[70], 1, 0),
        replace_random_words(texts[140], 1, 1),
    ]
    with patch.object(
        near_duplicates, "_block_pairs", wraps=near_duplicates._block_pairs
    ) as spy:
        groups = group_near_duplicates(documents(spark, texts), block_weight=3000)
    assert collect_sorted_rows(groups.where("NOT kept"), "doc_id", "component_id") == [
        (150, 70),
        (151, 140),
    ]
    candidate_ids = {row.doc_id for row in spy.call_args.args[0].collect()}
    assert len(candidate_ids) < 10
