"""Tests for quality metrics against a Python reference, and for rule cascade ordering."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit, octet_length, raise_error

from tests.llm.corpus import (
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardmill.llm import quality_rules
from wardmill.llm.quality_rules import (
    RuleOutcome,
    Rule,
    apply_cascade,
    order_rules,
    profile,
)


def compute_reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a b a b a b ",
        "\n",
        "\n",
        "\t",
        "\r\n",
        "😀# ",
        " ",
        "<|> ",
        "\v\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n \n", "a " * 8, "a " * 9, f"{prose(1, 30_000)} " * 2]
    metrics_df = quality_rules.with_measures(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *quality_rules.BASE_MEASURES) == [
        (doc_id, *compute_reference_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_rules_reject_low_quality_text_and_keep_prose(spark, capsys):
    texts_by_rule = {
        None: prose(1),
        "too_short": prose(2, 19),
        "repeated_phrases": f"{prose(3, 30)} " * 2,
        "many_symbols": prose(4).replace(" ", "# "),
        "repeated_lines": "\nMore\n".join(["More\n" * 9, *prose(5, 30).split()]),
        "word_length": " ".join(prose(seed, 5).replace(" ", "") for seed in range(30)),
        "few_letters": " ".join(map(str, range(100, 150))),
        "shouting": prose(6).upper(),
    }
    rows = [*texts_by_rule.values(), (None, None), (0, prose(1))]
    result_df = apply_cascade(
        with_conflicting_columns(documents(spark, rows)).repartition(2)
    )
    expected = [
        (doc_id, name, name is None) for doc_id, name in enumerate(texts_by_rule)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by", "kept") == [
        (None, "too_short", False),
        expected[0],
        *expected,
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df, capsys))
    assert apply_cascade(documents(spark, [])).count() == 0


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "twin", "cheap", "other", "idle")]
    outcomes = [
        RuleOutcome([True, True, True, False, False], 50, [5000, 100, 50, 150, 50]),
        RuleOutcome([True, False, False, True, False], 10, [1000, 20, 10, 30, 10]),
        RuleOutcome([True, False, False, False, False], 40, [4000, 80, 40, 120, 40]),
    ]
    names = [rule.name for rule in order_rules(rules, outcomes)]
    assert names == ["cheap", "other", "dear", "idle", "twin"]
    assert order_rules(rules, []) == rules


def test_equally_selective_rules_are_ordered_by_profiled_cost(spark):
    docs_df = documents(spark, [prose(seed, 20_000) for seed in range(20)])
    rules = [
        Rule("dear", lambda m: m["n_repeat_words"] == 0),
        Rule("cheap", lambda m: octet_length(m["text"]) > 0),
    ]
    assert order_rules(rules, profile(docs_df, rules, (), 100))[0].name == "cheap"


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("undecided", lambda m: lit(None).cast("boolean")),
        Rule("first", lambda m: m["n_words"] > 0),
        Rule("never", lambda m: raise_error(m["text"]).isNull()),
    ]
    result_df = apply_cascade(documents(spark, ["word"]), rules, sample_size=0)
    assert collect_sorted_rows(result_df, "rejected_by") == [("first",)]
