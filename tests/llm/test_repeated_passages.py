"""Tests for content-defined chunking, and for passage deduplication against brute force."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardmill.llm.repeated_passages import (
    GEAR,
    chunk,
    gear_hashes,
    remove_repeated_passages,
)


def digests(text: str) -> set:
    return set(chunk([text], 12, 24).digests.values.tolist())


def find_spans_by_brute_force(
    rows: list[tuple[int, str]], ngram_size: int
) -> list[tuple[int, list]]:
    """Return each document's spans covered by word n-grams that also occur under a lower doc_id."""
    first_doc_ids, result = {}, []
    for doc_id, text in sorted(rows):
        words, spans = list(re.finditer(r"\S+", text)), []
        for start in range(len(words) - ngram_size + 1):
            ngram = words[start : start + ngram_size]
            if (
                first_doc_ids.setdefault(tuple(word[0] for word in ngram), doc_id)
                < doc_id
            ):
                overlaps = spans and ngram[0].start() <= spans[-1][1]
                spans.append(
                    (spans.pop()[0] if overlaps else ngram[0].start(), ngram[-1].end())
                )
        result.append((doc_id, spans))
    return sorted(result)


def test_gear_hashes_match_rolling_hash_recurrence():
    symbols = np.random.default_rng(0).integers(0, 1000, 200, np.uint32)
    rolling_hash, expected = 0, []
    for symbol in symbols:
        rolling_hash = ((rolling_hash << 4) + int(GEAR[symbol % 256])) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(symbols).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix, suffix = prose(1, 2000), prose(2, 2000)
    original_digests = digests(f"{prefix} {suffix}")
    assert len(original_digests) > 400
    assert 0 < len(original_digests - digests(f"{prefix} some new words {suffix}")) < 15


def test_chunks_are_independent_of_other_texts_in_batch():
    texts = [f"a {prose(seed, seed * 3)}" for seed in range(40)]
    batch_digests = chunk(texts, 12, 24).digests
    assert [set(batch_digests.run(n).tolist()) for n in range(40)] == list(
        map(digests, texts)
    )


def test_50_word_repeats_share_a_chunk_but_23_word_repeats_do_not():
    for seed in range(300):
        letters = " ".join(random.Random(seed).choices("abcdefgh", k=50))
        for passage in (prose(seed, 50), letters, prose(seed, 23)):
            left, right = (
                f"{prose(k + seed, 30)} {passage} {prose(k, 30)}" for k in (1000, 2000)
            )
            assert bool(digests(left) & digests(right)) == (len(passage.split()) == 50)


def test_keeps_duplicate_passage_only_in_first_document(spark):
    passage = prose(99, 120)
    texts = [
        f"😀 {prose(n, 40 + n)} {passage * (n % 3 > 0)} {prose(50 + n)}"
        for n in range(30)
    ]
    result = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    for row, text in zip(result, texts, strict=True):
        assert (row.n_shared_chunks > 0) == (passage in text)
        if passage not in text or row.doc_id == 1:
            assert (row.text, row.removed_spans, row.n_removed_chars) == (text, [], 0)
        else:
            ((start, end),) = row.removed_spans
            assert text[start:end] == passage
            assert (row.text, row.n_removed_chars) == (
                text[:start] + text[end:],
                end - start,
            )


def test_removal_threshold_is_50_words_regardless_of_whitespace(spark):
    words = prose(7, 50).split()
    passages = [
        " ".join(words[5:45]),
        " ".join(words),
        " ".join(words[1:]),
        " \r\n\t".join(words),
    ]
    texts = [f"before{n} {passage} after{n}" for n, passage in enumerate(passages)]
    result = collect_sorted_rows(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
    )
    assert result == list(enumerate([*texts[:3], "before3  after3"]))


@pytest.mark.parametrize(("window", "min_words"), [(12, 24), (3, 4)])
def test_removed_spans_match_brute_force(spark, window, min_words):
    rng = random.Random(window)
    sources = [prose(1, 400).split(), rng.choices("ab😀", k=400), ["la"] * 400]

    def sample_excerpt() -> str:
        start = rng.randrange(300)
        return rng.choice([" ", "\n\n"]).join(
            rng.choice(sources)[start:][: rng.randrange(110)]
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randrange(4))) for _ in range(120)
    ]
    texts += [replace_random_words(prose(2, 300), seed % 6, seed) for seed in range(40)]
    rows = [(rng.randrange(150), text) for text in texts]
    result = remove_repeated_passages(
        documents(spark, rows), window, min_words
    ).collect()
    actual = sorted((row.doc_id, list(map(tuple, row.removed_spans))) for row in result)
    assert actual == find_spans_by_brute_force(rows, 2 * window + min_words + 2)


def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = prose(1, 100_000)
    repeated_text = f"{prose(2)} {prose(2)}"
    rows = [
        (0, None),
        (1, ""),
        (2, repeated_text),
        (2, repeated_text),
        (3, long_text),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (None, repeated_text)]))
    assert collect_sorted_rows(remove_repeated_passages(docs_df), "doc_id", "text") == [
        (None, repeated_text),
        (0, ""),
        (1, ""),
        *[(2, repeated_text)] * 2,
        (3, long_text),
        (4, ""),
    ]
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0
