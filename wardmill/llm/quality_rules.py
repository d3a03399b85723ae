"""Heuristic quality rules, run as a cascade that short-circuits at a document's first failed rule.

Each rule's cost and rejections are profiled on a sample. The rules then run in descending order of
rejections per unit of cost, so most low-quality documents skip the expensive ones. The order
affects the cost and the reported rejection reason, but never whether a document is kept.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    reflect,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wardmill.llm.batches import sanitize_text
from wardmill.llm.expressions import let

log = logging.getLogger(__name__)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A named predicate on text measures that rejects a document when true."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class RuleOutcome(NamedTuple):
    """Document count and total time per rule for sampled documents that failed the same rules."""

    failed: Sequence[bool]
    documents: int
    nanoseconds: Sequence[int]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule(
        "word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


def extract_words(text: Column) -> Column:
    """Return the matches of ``WORD``, using replace and split, which is faster than the regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def build_measures(text: Column, words: Column) -> dict[str, Column]:
    """Return the text measures by name. Each is evaluated only when a rule needs it."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def length_without(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": let(lines, lambda x: size(x) - size(array_distinct(x))),
        "n_repeat_words": let(_window_hashes(words), _words_in_repeated_windows),
        "n_lines": size(lines),
        "n_letters": length_without(r"[^\p{L}\p{M}]+"),
        "n_capitals": length(text) - length_without(r"\p{Lu}+"),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def with_measures(docs: DataFrame, names: Sequence[str] = BASE_MEASURES) -> DataFrame:
    """Add measures of the full text as columns. They are all 0 for a null or empty text."""

    def build_struct(text: Column, words: Column) -> Column:
        measures = build_measures(text, words)
        return F.struct(*[measures[name].alias(name) for name in names])

    struct = let(
        sanitize_text(),
        lambda text: let(extract_words(text), lambda w: build_struct(text, w)),
    )
    temp_col = names[0]
    return docs.withColumn(temp_col, struct).withColumns(
        {x: col(temp_col)[x] for x in names}
    )


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measured: Collection[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first failed rule in the cascade, or null).

    ``measured`` lists measures that are already columns of ``docs`` and need no recomputation.
    Rules are ordered using about ``sample_size`` documents, then applied to every full text.

    A null text is treated as empty and is therefore too short. A rule that evaluates to null does
    not reject. Rows are evaluated independently, so duplicate rows get the same result and empty
    input returns no rows. Other columns are preserved unless a new column has the same name.
    """
    ordered = order_rules(rules, profile(docs, rules, measured, sample_size))
    log.info("Rule order: %s", ", ".join(rule.name for rule in ordered))

    def find_first_failure(text: Column) -> Column:
        measures = _resolve_measures(text, measured)
        failures = [when(rule.rejects(measures), rule.name) for rule in ordered]
        return coalesce(*failures, lit(None).cast("string"))

    # Inside a lambda, Spark does not eagerly evaluate subexpressions shared by several rules.
    evaluated = docs.withColumn("rejected_by", let(sanitize_text(), find_first_failure))
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def profile(
    docs: DataFrame, rules: Sequence[Rule], measured: Collection[str], sample_size: int
) -> list[RuleOutcome]:
    """Run every rule on a sample, timing each one with the executor's clock."""

    def time_rules(text: Column) -> Column:
        measures = _resolve_measures(text, measured)
        readings = [_nano_time()]
        for rule in rules:
            readings += [
                coalesce(rule.rejects(measures), lit(False)).cast("long"),
                _nano_time(),
            ]
        return array(*readings)

    # Unlike DataFrame.sample, a filter is pushed down and runs before the measures are computed.
    sample = docs.where(
        pmod(xxhash64("doc_id", "text"), max(docs.count(), 1)) < sample_size
    )
    trial = col("trial")
    result_indices = range(1, 2 * len(rules), 2)
    outcomes = (
        sample.select(let(sanitize_text(), time_rules).alias("trial"))
        .groupBy(array(*[trial[i] == 1 for i in result_indices]))
        .agg(
            F.count("*"),
            array(*[F.sum(trial[i + 1] - trial[i - 1]) for i in result_indices]),
        )
    )
    return [RuleOutcome(*row) for row in outcomes.collect()]


def order_rules(rules: Sequence[Rule], outcomes: Sequence[RuleOutcome]) -> list[Rule]:
    """Order rules greedily by rejections per nanosecond on the documents not yet rejected.

    Using only the remaining documents avoids crediting a rule with an earlier rule's rejections.
    Ties are broken by lower cost on the full sample, then by input order.
    """
    pending, remaining, ordered = list(range(len(rules))), outcomes, []

    def score_rule(index: int) -> tuple[float, int]:
        rejected = sum(
            outcome.documents for outcome in remaining if outcome.failed[index]
        )
        cost = sum(outcome.nanoseconds[index] for outcome in remaining)
        return rejected / max(cost, 1), -sum(
            outcome.nanoseconds[index] for outcome in outcomes
        )

    while pending:
        best = max(pending, key=score_rule)
        pending.remove(best)
        ordered.append(rules[best])
        remaining = [outcome for outcome in remaining if not outcome.failed[best]]
    return ordered


def _resolve_measures(text: Column, measured: Collection[str]) -> dict[str, Column]:
    return build_measures(text, extract_words(text)) | {
        name: col(name) for name in measured
    }


def _nano_time() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding word window, built from the hashes of its two halves."""

    def double_windows(windows: Column, width: int) -> Column:
        def hash_pairs(halves: Column) -> Column:
            count = greatest(size(halves) - width, lit(0))
            first = F.slice(halves, 1, count)
            second = F.slice(halves, 1 + width, count)
            return zip_with(first, second, lambda left, right: xxhash64(left, right))

        return let(windows, hash_pairs)

    hashes, width = words, 1
    while width < WINDOW_WORDS:
        hashes, width = double_windows(hashes, width), 2 * width
    return hashes


def _words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting on their hashes."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_windows, i - 1)
            next_entry = get(sorted_windows, i + 1)
            return (entry["hash"] == prev_entry["hash"]) | (
                entry["hash"] == next_entry["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(WINDOW_WORDS)
        deltas = transform(
            starts, lambda start, i: least(width, start - get(starts, i - 1))
        )
        return aggregate(deltas, lit(0), lambda acc, delta: acc + delta)

    indexed = transform(
        windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    word_count = let(
        let(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), word_count).otherwise(0)
