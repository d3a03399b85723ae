"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A 30-word item has near-zero Jaccard similarity with a book that quotes it. Items are therefore
partitioned by size in powers of two, and for each partition a document is split into windows no
larger than that partition's items. If a fraction ``t`` of an item's shingles occurs anywhere in the
document, each MinHash of the item matches that of some window with probability at least ``t / 2``,
regardless of document length. Candidates are then verified by computing exact containment against
the full document.

The items are the query set. They are indexed in blocks of bounded size, and each block's index is
broadcast and matched against all documents, so the documents are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    when,
)

from wardmill.llm.batches import broadcast, map_slices, sanitize_text
from wardmill.llm.joins import left_join_results, broadcast_if_small
from wardmill.llm.words import (
    ALPHANUMERIC,
    Ragged,
    code_points,
    odd_numbers,
    ragged_ranges,
    shingles,
    split_words,
)
from wardmill.operators.groups import union_all
from wardmill.session import materialize

MATCH_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long"

# Maximum probability of missing an item whose containment is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# An index uses about 8 bytes per word and per MinHash of its items, or 64 MB per block.
MAX_BLOCK_ENTRIES = 8_000_000


class SizePartition(NamedTuple):
    """The items of one size class, as sorted MinHashes and their item indices per permutation."""

    window: int
    minima: np.ndarray
    items: np.ndarray


class ContainmentIndex:
    """Index of the shingle sets and size-partitioned MinHashes for one block of items."""

    def __init__(self, items: list[Row], width: int, min_percent: int):
        self.width, self.min_percent = width, min_percent
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        self.sets = _build_item_shingle_sets([item.text for item in items], width)
        self.factors = odd_numbers(compute_num_permutations(min_percent)).astype(
            np.uint32
        )
        hashes = self.sets.values.astype(np.uint32)
        minhashes = np.stack(
            [self.sets.reduce(np.minimum, hashes * factor) for factor in self.factors]
        )
        size_classes = np.frexp(self.sets.sizes())[1]
        self.partitions = []
        for size_class in np.unique(size_classes[size_classes > 0]).tolist():
            item_indices = np.flatnonzero(size_classes == size_class).astype(np.int32)
            sorted_indices = item_indices[
                np.argsort(minhashes[:, item_indices], axis=1)
            ]
            window = 2 ** (size_class - 1)
            self.partitions.append(
                SizePartition(
                    window,
                    np.take_along_axis(minhashes, sorted_indices, 1),
                    sorted_indices,
                )
            )

    def search(self, batch: pa.RecordBatch) -> list:
        """Return the matches for a batch of documents as ``MATCH_SCHEMA`` columns."""
        doc_shingles = _compute_shingles(batch["text"].to_pylist(), self.width)
        candidates = self._candidates(doc_shingles)
        item_sizes = self.sets.sizes()[candidates.values]
        overlaps = Ragged(np.zeros_like(item_sizes), candidates.bounds)
        for doc_index in np.flatnonzero(candidates.sizes()):
            item_indices = candidates.run(doc_index)
            starts = self.sets.bounds[item_indices]
            shingle_indices = ragged_ranges(
                starts, self.sets.bounds[item_indices + 1] - starts
            )
            in_doc = _isin_sorted(
                self.sets.values[shingle_indices.values],
                np.sort(doc_shingles.run(doc_index)),
            )
            overlaps.run(doc_index)[:] = shingle_indices.reduce(np.add, in_doc)
        is_match = 100 * overlaps.values >= self.min_percent * item_sizes
        doc_ids = batch["doc_id"].take(candidates.owners()[is_match])
        return [
            doc_ids,
            self.item_ids.take(candidates.values[is_match]),
            overlaps.values[is_match],
            item_sizes[is_match],
        ]

    def _candidates(self, doc_shingles: Ragged) -> Ragged:
        """For each document, return the indices of items that share a MinHash with any window."""
        hashes = doc_shingles.values.astype(np.uint32)
        num_items = len(self.item_ids)
        pair_keys = [np.zeros(0, np.int64)]
        for partition in self.partitions:
            windows = ragged_ranges(0, -(-doc_shingles.sizes() // partition.window))
            window_docs = windows.owners()
            starts = (
                doc_shingles.bounds[window_docs] + windows.values * partition.window
            )
            for factor, minhashes, item_indices in zip(
                self.factors, partition.minima, partition.items
            ):
                window_minhashes = np.minimum.reduceat(hashes * factor, starts)
                hits = np.flatnonzero(_isin_sorted(window_minhashes, minhashes))
                left = np.searchsorted(minhashes, window_minhashes[hits])
                collisions = ragged_ranges(
                    left,
                    np.searchsorted(minhashes, window_minhashes[hits], "right") - left,
                )
                pair_keys.append(
                    window_docs[hits][collisions.owners()] * num_items
                    + item_indices[collisions.values]
                )
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate(pair_keys)), num_items
        )
        return Ragged(
            item_indices,
            np.searchsorted(doc_indices, np.arange(len(doc_shingles.bounds))),
        )


def compute_num_permutations(min_percent: int) -> int:
    """Return the number of MinHash permutations needed to meet ``MAX_FALSE_NEGATIVE_RATE``."""
    return math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE) / math.log(1 - min_percent / 200)
    )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    max_block_entries: int = MAX_BLOCK_ENTRIES,
) -> DataFrame:
    """Find documents that contain at least ``min_percent`` of an item's distinct shingles.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``shared_shingles``,
    ``item_shingles`` and ``containment``. A shingle is ``width`` alphanumeric words, and matching
    ignores case, whitespace and punctuation.

    Null or empty text never matches, nor do items shorter than ``width`` words, which could match
    by chance. Long texts are not truncated. Results are deduplicated, and null ids are returned as
    null. The result is empty if either input is empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    item_rows = items.select(
        col("item_id").cast("long"), sanitize_text()
    ).toLocalIterator()

    def search_block(block: list[Row]) -> DataFrame:
        broadcast_index = broadcast(spark, ContainmentIndex(block, width, min_percent))
        matches = map_slices(
            texts, lambda batch: broadcast_index.value.search(batch), MATCH_SCHEMA
        )
        materialized_matches = materialize(matches, "matches")
        broadcast_index.unpersist()
        return materialized_matches

    blocks = _iter_item_blocks(
        item_rows, compute_num_permutations(min_percent), max_block_entries
    )
    block_matches = [search_block(block) for block in blocks] or [
        spark.createDataFrame([], MATCH_SCHEMA)
    ]
    containment = col("shared_shingles") / col("item_shingles")
    return union_all(block_matches).distinct().withColumn("containment", containment)


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, the maximum verified ``containment`` (0 if none) and ``item_ids``.

    ``matches`` is the output of ``find_benchmark_matches``. Rows with the same id get the same
    result, and ``contaminated`` is null for rows with a null id.
    """
    matches_by_doc = matches.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        F.max("containment").alias("containment"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    defaults = {
        "contaminated": when(col("doc_id").isNotNull(), False),
        "containment": lit(0.0),
        "item_ids": array(),
    }
    filled_columns = {
        name: coalesce(name, default) for name, default in defaults.items()
    }
    return left_join_results(docs, matches_by_doc).withColumns(filled_columns)


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``matches``. Null ids are treated as equal."""
    contaminated_ids = broadcast_if_small(
        matches.select("doc_id").distinct().toDF("doc_id")
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _iter_item_blocks(
    items: Iterable[Row], num_permutations: int, max_block_entries: int
) -> Iterator[list[Row]]:
    """Yield item blocks of about ``max_block_entries`` entries, at one word per two characters."""
    block, num_entries = [], 0
    for item in items:
        block.append(item)
        num_entries += num_permutations + len(item.text) // 2
        if num_entries >= max_block_entries:
            yield block
            block, num_entries = [], 0
    if block:
        yield block


def _compute_shingles(texts: list[str], width: int) -> Ragged:
    return shingles(split_words(code_points(texts), ALPHANUMERIC).hashes, width)


def _build_item_shingle_sets(
    texts: list[str], width: int, batch_size: int = 1000
) -> Ragged:
    batches = [
        _compute_shingles(texts[start : start + batch_size], width).distinct()
        for start in range(0, len(texts), batch_size)
    ]
    bounds = np.cumsum(np.concatenate([[0], *(batch.sizes() for batch in batches)]))
    return Ragged(np.concatenate([batch.values for batch in batches]), bounds)


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
