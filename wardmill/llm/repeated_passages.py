"""Removing passages that repeat across documents, by content-defined chunking.

A gear hash rolls over the characters, and a text is cut after each word at which that hash is the
lowest of some ``window`` consecutive words. Cuts thus depend only on the text nearby: an insertion
moves none but its neighbors. A chunk runs from a cut to the first one at least ``min_words`` later.
One starts at every cut, so chunks overlap, and two copies of a passage agree from its first cut on
instead of waiting for their chunk sequences to fall into step.

A passage is any run of ``2 * window + min_words + 2`` words, 50 by default. Its own words decide on
one chunk inside it, and the passages of one chunk together are that chunk's context. Chunks are
deduplicated by digest. Where all copies of a chunk have the same context, the later ones go with
it. Only where contexts differ, as at the ends of a repeat, are the passages compared one by one.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    inline,
    inline_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wardmill.llm.batches import map_slices, sanitize_text
from wardmill.llm.joins import broadcast_if_small
from wardmill.llm.words import (
    EXACT,
    TEXT_SEPARATOR,
    Ragged,
    code_points,
    mix64,
    ragged_ranges,
    split_words,
)
from wardmill.operators.groups import union_all
from wardmill.session import materialize

# The hash of 32 bits moves by 4 for each character, and so forgets all but the last 8. At the end
# of a word, these belong to that word and at most three before it.
GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
GEAR_SHIFT = 4
GEAR_WORDS_BEFORE = 3

DIGEST_BASE = 0x9E3779B97F4A7C15

# The hash of the text keeps apart different rows of one id.
ROW_KEY = ["doc_id", "text_hash"]


class Chunks(NamedTuple):
    """Each text's chunks and passages. ``chunk_of`` gives the number of each passage's chunk."""

    digests: Ragged
    contexts: np.ndarray
    passages: Ragged
    chunk_of: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window: int = 12, min_words: int = 24
) -> DataFrame:
    """Leave each passage only in the document with the least id that has it.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the ``removed_spans`` of the
    original (code points, end excluded), ``n_removed_chars``, and ``n_shared_chunks``, which also
    counts those that the document keeps. A repeat goes from its first word to its last, and one
    shorter than a passage stays. Words compare as written, and white space does not matter.

    A null text is empty, and a long one is chunked whole. Repeats within one document stay, so
    repeated rows are treated alike. A row without an id neither loses nor claims a passage. An
    empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    keyed = texts.withColumn("text_hash", xxhash64("text"))
    chunker = partial(chunk, window=window, min_words=min_words)
    examined = map_slices(
        keyed.join(_classify_shared_chunks(texts, chunker), "doc_id"),
        partial(_resolve_chunk_spans, chunker),
        "doc_id long, text_hash long, n_shared_chunks long, "
        "lost array<struct<start: int, end: int>>, "
        "doubtful array<struct<digest: long, start: int, end: int>>",
    )
    cuts = materialize(_find_spans_to_remove(materialize(examined, "examined")), "cuts")
    cuts = broadcast_if_small(cuts, 64 + 32 * size("spans"))
    return map_slices(
        keyed.join(cuts, ROW_KEY, "left").fillna({"n_shared_chunks": 0}),
        _remove_spans,
        "doc_id long, text string, removed_spans array<struct<start: long, end: long>>, "
        "n_removed_chars long, n_shared_chunks long",
    )


def gear_hashes(symbols: np.ndarray) -> np.ndarray:
    """``hash = (hash << GEAR_SHIFT) + GEAR[symbol]`` after every symbol, by doubling the reach."""
    hashes = GEAR.take(symbols.astype(np.uint8))
    for reach in (1, 2, 4):
        hashes[reach:] += hashes[:-reach] << GEAR_SHIFT * reach
    return hashes


def chunk(texts: list[str], window: int, min_words: int) -> Chunks:
    """Chunk each text on its own. One that is shorter than a passage has no chunks."""
    points = code_points(texts)
    words = split_words(points, EXACT)
    length = GEAR_WORDS_BEFORE + 2 * window + min_words - 1
    passages = ragged_ranges(
        words.hashes.bounds[:-1], np.maximum(words.hashes.sizes() - length + 1, 0)
    )
    first = passages.values
    after = passages.values + length

    cuts = _cuts(EXACT(points.values), window)
    own_cut = cuts[first + GEAR_WORDS_BEFORE]
    opens = np.diff(own_cut, prepend=0) > 0
    chunks = Ragged(own_cut, passages.bounds).where(opens)
    chunk_ends = cuts[np.searchsorted(cuts, chunks.values + min_words)]

    digest = _SpanDigests(words.hashes.values)
    origin = np.repeat(points.bounds[:-1] + len(TEXT_SEPARATOR), passages.sizes())
    return Chunks(
        digests=Ragged(digest(chunks.values, chunk_ends), chunks.bounds),
        contexts=digest(first[opens], after[np.roll(opens, -1)]),
        passages=Ragged(digest(first, after), passages.bounds),
        chunk_of=np.cumsum(opens) - 1,
        starts=words.starts[first] - origin,
        ends=words.ends[after - 1] - origin,
    )


def _classify_shared_chunks(texts: DataFrame, chunker: partial) -> DataFrame:
    """Per document with shared chunks: those ``lost`` with their context, and the ``doubtful``."""
    schema = "doc_id long, digest long, context int"
    held = map_slices(
        texts.where("doc_id IS NOT NULL"),
        partial(_compute_chunk_digests, chunker),
        schema,
    )
    held = materialize(held, "chunks")
    shared = _find_shared_digests(
        held, (F.min("context") < F.max("context")).alias("differs")
    )
    digest = col("digest")
    differs = col("differs")
    return (
        held.join(shared, "digest")
        .groupBy("doc_id")
        .agg(
            collect_set(when(~differs & expr("doc_id > keeper"), digest)).alias("lost"),
            collect_set(when(differs, digest)).alias("doubtful"),
            size(collect_set(digest)).cast("long").alias("n_shared_chunks"),
        )
    )


def _find_spans_to_remove(examined: DataFrame) -> DataFrame:
    """Unite each row's lost contexts with those doubtful passages that a lesser id also has."""
    doubtful = examined.select(*ROW_KEY, inline("doubtful"))
    confirmed = doubtful.join(_find_shared_digests(doubtful), "digest").where(
        "doc_id > keeper"
    )
    lost = examined.select(*ROW_KEY, "n_shared_chunks", inline_outer("lost"))
    span = when(col("start").isNotNull(), struct("start", "end"))
    return (
        union_all([confirmed, lost])
        .groupBy(*ROW_KEY)
        .agg(
            F.max("n_shared_chunks").alias("n_shared_chunks"),
            sort_array(collect_set(span)).alias("spans"),
        )
        .withColumn("spans", _merge_spans(col("spans")))
    )


def _find_shared_digests(held: DataFrame, *details: Column) -> DataFrame:
    """The digests that several documents hold, each with the least of them as its ``keeper``."""
    holders = held.groupBy("digest").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), *details
    )
    # Stored, so that both sides of the join come from a shuffle and a common digest can be split.
    return materialize(holders.where("keeper < last").drop("last"), "shared")


def _merge_spans(spans: Column) -> Column:
    """Join the overlapping ones among spans whose starts and ends both ascend."""
    opening = F.filter(
        spans, lambda x, i: (i == 0) | (x["start"] > get(spans, i - 1)["end"])
    )
    last = size(spans) - 1
    closing = F.filter(
        spans, lambda x, i: (i == last) | (x["end"] < get(spans, i + 1)["start"])
    )
    return zip_with(
        opening, closing, lambda first, final: first.withField("end", final["end"])
    )


def _cuts(symbols: np.ndarray, window: int) -> np.ndarray:
    """For the window from each word on, the word before which it cuts. Ties go to the first."""
    inside = symbols != 0
    spaced = symbols[inside | np.roll(inside, 1)]
    gear = gear_hashes(spaced)[np.flatnonzero(spaced == 0) - 1]
    lowest = gear.astype(np.uint64) << 32 | np.arange(len(gear), dtype=np.uint64)
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return lowest.astype(np.uint32).astype(np.int64) + 1


class _SpanDigests:
    """The polynomial hash of any span of words, from one table of prefix sums."""

    def __init__(self, hashes: np.ndarray):
        powers, self._inverses = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (DIGEST_BASE, pow(DIGEST_BASE, -1, 2**64))
        )
        self._sums = np.insert(np.cumsum(hashes * powers), 0, 0)

    def __call__(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        return ((self._sums[after] - self._sums[first]) * self._inverses[first]).view(
            np.int64
        )


def _compute_chunk_digests(chunker: partial, rows: pa.RecordBatch) -> list:
    chunks = chunker(rows["text"].to_pylist())
    # Contexts are compared only among the copies of one chunk, for which half the bits suffice.
    contexts = (chunks.contexts >> 32).astype(np.int32)
    return [
        rows["doc_id"].take(chunks.digests.owners()),
        chunks.digests.values,
        contexts,
    ]


def _resolve_chunk_spans(chunker: partial, rows: pa.RecordBatch) -> list:
    """Turn the verdicts on chunks into spans: runs of lost passages, and single doubtful ones."""
    chunks = chunker(rows["text"].to_pylist())
    numbers = Ragged(np.arange(len(chunks.chunk_of)), chunks.passages.bounds)

    def passages_of(verdict: str) -> Ragged:
        listed = [
            np.isin(chunks.digests.run(n), one.values)
            for n, one in enumerate(rows[verdict])
        ]
        return numbers.where(np.concatenate(listed)[chunks.chunk_of])

    lost, (doubtful, bounds) = passages_of("lost"), passages_of("doubtful")
    # Adding the row's number breaks a run of consecutive passages where the next text begins.
    opens = np.diff(lost.values + lost.owners(), prepend=-2) > 1
    runs = lost.where(opens)
    last = lost.values[np.roll(opens, -1)]
    starts = chunks.starts
    ends = chunks.ends
    digests = chunks.passages.values
    return [
        *rows.select([*ROW_KEY, "n_shared_chunks"]).columns,
        _to_struct_lists(runs.bounds, start=starts[runs.values], end=ends[last]),
        _to_struct_lists(
            bounds, digest=digests[doubtful], start=starts[doubtful], end=ends[doubtful]
        ),
    ]


def _to_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds, pa.record_batch(fields).to_struct_array())


def _remove_spans(rows: pa.RecordBatch) -> list:
    texts = rows["text"].to_pylist()
    removed = [0] * len(rows)
    spans = [listed or [] for listed in rows["spans"].to_pylist()]
    for row, text in enumerate(texts):
        edges = [0, *(edge for span in spans[row] for edge in span.values()), len(text)]
        texts[row] = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        removed[row] = len(text) - len(texts[row])
    return [rows["doc_id"], texts, spans, removed, rows["n_shared_chunks"]]
