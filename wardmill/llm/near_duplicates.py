"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature has 16 chunks of 6 symbols of 8 bits. By the pigeonhole principle, two signatures that
differ in at most 31 symbols have a chunk in which at most one symbol differs. Each chunk is
therefore indexed once per symbol with that symbol masked, so all such pairs share a join key.
More distant pairs nearly always share a key as well: a pair with Jaccard similarity 0.8 is missed
once in 25 million.

Candidate pairs are never materialized. Identical shingle sets are deduplicated first, and documents
that share keys are partitioned into tiles of bounded size. Each task verifies a tile's candidate
edges against the full sets and returns only a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from wardmill.llm.batches import map_slices, sanitize_text
from wardmill.llm.joins import broadcast_if_small
from wardmill.llm.words import (
    ASCII_FOLDED,
    Ragged,
    code_points,
    mix64,
    odd_numbers,
    shingles,
    split_words,
)
from wardmill.operators.graph import connected_components
from wardmill.operators.skew import lookup
from wardmill.session import materialize

CHUNKS = 16
CHUNK_SYMBOLS = 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
GUARANTEED_DISTANCE = 2 * CHUNKS - 1

# Each signature produces one index row per symbol. This limit keeps a task's aggregation in memory.
SIGNATURES_PER_TASK = 10_000

# A document's weight is its shingle count plus a constant, which bounds a block's bytes and rows.
BLOCK_WEIGHT = 250_000
DOCUMENT_WEIGHT = 250

# Block pairing replicates a group once per block outside its main component. Above this threshold,
# it is cheaper to prune the group by counting shingles first. Pruning does not change the edges.
MIN_BLOCKS_TO_PRUNE = 4


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per document.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents share an edge if their Jaccard
    similarity is at least ``min_percent`` percent. ``component_id`` is the minimum id in the
    connected component, and that document is kept. The signature is sized for thresholds of 80
    percent or more; at 70 it misses one borderline edge in 6,000.

    A null or wordless text has an empty set and matches nothing. Long texts are not truncated.
    Rows that share an id count as one document of ``n_rows`` rows, with the minimum component id
    and maximum shingle count among them. Rows with a null id are dropped, empty input returns no
    rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text()).where(
        "doc_id IS NOT NULL"
    )
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = materialize(
        map_slices(texts, partial(_compute_sketches, width=width), schema), "sketches"
    )
    deduped = sketches.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    deduped = materialize(deduped.agg(F.min("doc_id").alias("doc_id")), "originals")

    weights = deduped.select(
        "doc_id", (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    )
    members = materialize(hamming_groups(deduped).join(weights, "doc_id"), "members")
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    sets = map_slices(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(),
        partial(_pack_shingle_sets, width=width),
        "doc_id long, signature binary, shingles binary",
    )
    components = _find_components(
        members, materialize(sets, "sets"), min_percent, block_weight
    )

    digest_components = deduped.join(components, "doc_id", "left").select(
        "digest", coalesce("component", "doc_id").alias("component")
    )
    return (
        lookup(sketches.drop("signature"), digest_components, "digest", ["doc_id"])
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("component", "doc_id")).alias("component_id"),
            F.count("*").alias("n_rows"),
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row per group found by ``group_near_duplicates``, preserving all columns."""
    duplicates = group_near_duplicates(docs, width, min_percent).where(
        "NOT kept OR n_rows > 1"
    )
    duplicates = materialize(duplicates.select("doc_id", "kept"), "surplus")
    to_drop = broadcast_if_small(duplicates.where("NOT kept"))
    deduped = docs.where("doc_id IS NOT NULL").join(to_drop, "doc_id", "left_anti")
    return (
        deduped
        if duplicates.where("kept").isEmpty()
        else deduped.dropDuplicates(["doc_id"])
    )


def hamming_groups(signatures: DataFrame) -> DataFrame:
    """Build candidate groups by ``signature`` and return ``leader`` and ``doc_id``.

    The input must be unique on ``doc_id``. Any two signatures within ``GUARANTEED_DISTANCE`` share
    a group. A group is the union of all index buckets with the same minimum id (the leader), so
    near duplicates are compared once rather than once per key.
    """
    spark = signatures.sparkSession
    num_partitions = math.ceil(signatures.count() / SIGNATURES_PER_TASK)
    num_partitions = min(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    chunks = [
        conv(F.hex(substring("signature", start + 1, CHUNK_SYMBOLS)), 16, 10).cast(
            "long"
        )
        for start in range(0, SYMBOLS, CHUNK_SYMBOLS)
    ]
    keys = [
        col("chunk").bitwiseAND(~(0xFF << 8 * position))
        + (col("number").cast("long") * CHUNK_SYMBOLS + position)
        * (1 << 8 * CHUNK_SYMBOLS)
        for position in range(CHUNK_SYMBOLS)
    ]
    index = (
        signatures.repartition(num_partitions, "doc_id")
        .select("doc_id", posexplode(array(*chunks)).alias("number", "chunk"))
        .select("doc_id", explode(array(*keys)).alias("key"))
    )
    buckets = index.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    # Materialize so that both sides of the join are shuffled and a skewed bucket can be split.
    shared_buckets = materialize(buckets.where("size > 1").drop("size"), "buckets")
    return index.join(shared_buckets, "key").select("leader", "doc_id").distinct()


def minhash_signatures(sets: Ragged) -> np.ndarray:
    """Return one signature per set, with 8 bits of the minimum hash under each permutation."""
    values = sets.values.astype(np.uint32)
    factors = odd_numbers(SYMBOLS).astype(np.uint32)
    min_hashes = np.stack(
        [sets.reduce(np.minimum, values * factor) for factor in factors], axis=1
    )
    return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)


def _find_components(
    members: DataFrame, sets: DataFrame, min_percent: int, block_weight: int
) -> DataFrame:
    """Find connected components within blocks, then compare unconnected members across blocks."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        def find_tile_edges(tile: pa.Table) -> pa.Table:
            edges = np.array(
                list(_spanning_edges(tile, min_percent)), np.int64
            ).reshape(-1, 2)
            return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

        grouped = tiles.join(sets, "doc_id").groupBy("leader", "low", "high")
        return grouped.applyInArrow(find_tile_edges, "src long, dst long")

    sizes = members.groupBy("leader").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    multi_block_groups = materialize(sizes.where("blocks > 1"), "crowded")
    components = connected_components(
        find_edges(_intra_block_tiles(members, multi_block_groups))
    )
    if not multi_block_groups.isEmpty():
        labelled = (
            members.join(multi_block_groups, "leader", "left_semi")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", coalesce("component", "doc_id"))
        )
        pruned = _prune_large_groups(
            materialize(labelled, "crowded"), sets, min_percent, block_weight
        )
        cross_block_edges = materialize(
            find_edges(_block_pairs(pruned, block_weight)), "links"
        )
        if not cross_block_edges.isEmpty():
            components = connected_components(cross_block_edges.union(components))
    return components.withColumnRenamed("node", "doc_id")


def _prune_large_groups(
    members: DataFrame, sets: DataFrame, min_percent: int, block_weight: int
) -> DataFrame:
    """Prune the groups that are expensive to compare pairwise, leaving the others unchanged."""
    is_large = col("other_blocks") > MIN_BLOCKS_TO_PRUNE
    large_groups = materialize(
        _block_counts(members, block_weight).where(is_large).select("leader"), "dear"
    )
    if large_groups.isEmpty():
        return members
    linkable = _filter_linkable_members(
        members.join(large_groups, "leader"), sets, min_percent
    )
    return members.join(large_groups, "leader", "left_anti").unionByName(linkable)


def _filter_linkable_members(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Filter out members that provably have no edge to another component, in linear time.

    Sets from different components can only overlap in shingles that occur in multiple components.
    For a pair to match, such shingles must make up at least ``min_percent`` of each set, and their
    combined count must be at least twice the minimum overlap, meaning that the two ``surplus``
    values sum to 0 or more. Otherwise unique texts that inflate a group because they share a
    template fail this check and are never compared.
    """
    member_sets = members.select("doc_id", "component").distinct().join(sets, "doc_id")
    exploded = map_slices(
        member_sets.select("doc_id", "component", col("shingles").alias("text")),
        _explode_shingles,
        "doc_id long, component long, size long, shingle long",
    )
    flagged = exploded.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    shared_shingles = materialize(flagged.where("shared").select("shingle"), "shingles")
    shared_count, size = col("count"), col("size")
    surpluses = (
        exploded.join(shared_shingles, "shingle")
        .groupBy("doc_id", "size")
        .count()
        .where(100 * shared_count >= min_percent * size)
        .groupBy("doc_id")
        .agg(
            F.max((100 + min_percent) * shared_count - 2 * min_percent * size).alias(
                "surplus"
            )
        )
    )
    candidates = materialize(members.join(surpluses, "doc_id"), "able")
    max_surplus = materialize(
        candidates.groupBy("leader").agg(F.max("surplus").alias("best")), "best"
    )
    return (
        candidates.join(max_surplus, "leader")
        .where("surplus + best >= 0")
        .select(*members.columns)
    )


def _block(count: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), count)


def _intra_block_tiles(members: DataFrame, multi_block_groups: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader to each so that the blocks can connect."""
    num_blocks = coalesce("blocks", lit(1))
    is_leader = col("doc_id") == col("leader")
    block_ids = when(is_leader, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_block(num_blocks))
    )
    return (
        members.join(multi_block_groups, "leader", "left")
        .select("leader", "doc_id", explode(block_ids).alias("low"))
        .withColumns({"high": col("low"), "component": col("doc_id")})
    )


def _block_counts(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each group's largest component by weight, and block counts for it and the rest."""
    component_weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    return component_weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("other_blocks"),
    )


def _block_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each member outside a group's main component with every other member.

    Blocks of the main component are not paired with each other, so a heavily duplicated document
    produces few tiles.
    """
    block_counts = _block_counts(members, block_weight)
    in_main = col("component") == col("main")
    num_main = col("main_blocks")
    num_other = col("other_blocks")
    block = when(in_main, num_other + _block(num_main)).otherwise(_block(num_other))
    num_partners = when(in_main, num_other).otherwise(num_other + num_main)
    return (
        members.join(materialize(block_counts.where(num_other > 0), "tiles"), "leader")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
        .select("leader", "doc_id", "low", "high", "component")
    )


def _spanning_edges(tile: pa.Table, min_percent: int) -> Iterator[tuple[int, int]]:
    """Yield edges verified against the full sets, skipping pairs that are already connected."""
    sets = [np.frombuffer(raw, "<u8") for raw in tile["shingles"].to_pylist()]
    symbols = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8).reshape(
        -1, SYMBOLS
    )
    components = tile["component"].to_numpy().copy()
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    bitmaps = _build_bitmaps(sets, sizes)
    # Cut off at seven standard deviations above the expected distance of a pair at the threshold.
    diff_rate = 1 - min_percent / 100
    max_distance = SYMBOLS * diff_rate + 7 * math.sqrt(
        SYMBOLS * diff_rate * (1 - diff_rate)
    )
    for row in range(1, len(sets)):
        candidates = np.flatnonzero(components[:row] != components[row])
        distances = np.count_nonzero(symbols[candidates] != symbols[row], axis=1)
        candidates = candidates[distances <= max(max_distance, GUARANTEED_DISTANCE)]
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= min_percent * (sizes[candidates] + sizes[row] - overlap)
        ]
        for component in set(components[matches].tolist()):
            yield component, components[row]
            components[components == component] = components[row]


def _build_bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, over the shingles that occur in more than one set."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]].astype(np.uint64)
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (rows, columns // 64), 1 << columns % 64)
    return bitmaps


def _shingle_sets(rows: pa.RecordBatch, width: int) -> Ragged:
    words = split_words(code_points(rows["text"].to_pylist()), ASCII_FOLDED)
    return shingles(words.hashes, width, whole_if_short=True).distinct()


def _compute_sketches(rows: pa.RecordBatch, width: int) -> list:
    sets = _shingle_sets(rows, width)
    digests = np.stack(
        [sets.reduce(np.add), sets.reduce(np.add, mix64(sets.values))], axis=1
    )
    return [
        rows["doc_id"],
        sets.sizes(),
        map(bytes, digests),
        map(bytes, minhash_signatures(sets)),
    ]


def _explode_shingles(rows: pa.RecordBatch) -> list:
    sets = [np.frombuffer(raw, "<i8") for raw in rows["text"].to_pylist()]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    row_ids = np.repeat(np.arange(len(sets)), sizes)
    repeated_rows = rows.select(["doc_id", "component"]).take(row_ids)
    return [*repeated_rows.columns, sizes[row_ids], np.concatenate(sets)]


def _pack_shingle_sets(rows: pa.RecordBatch, width: int) -> list:
    sets = _shingle_sets(rows, width)
    packed = [sets.run(i).tobytes() for i in range(len(rows))]
    return [rows["doc_id"], map(bytes, minhash_signatures(sets)), packed]
