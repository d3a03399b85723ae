"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full windows and one remainder. The pieces are
hash-partitioned into shards of bounded size, each with a representative length distribution. Each
shard is packed in descending length order, placing every piece in the tightest window that fits.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardmill.llm.batches import broadcast, map_slices, sanitize_text
from wardmill.llm.tokens import Encoder
from wardmill.llm.words import Ragged, ragged_ranges

SEQUENCE_LENGTH = 1024
PIECES_PER_SHARD = 32_768
ID_BYTES = 4

# Use large slices because the encoder scans its entire cache once per slice.
SLICE_BYTES = 4 * 2**20


class OpenWindows:
    """Segment tree of partially filled windows, indexed by remaining capacity.

    A leaf stores its own index if some window has exactly that remaining capacity, and 0 otherwise.
    An internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._windows = defaultdict(list)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``; return it and its remaining capacity, or None."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        self._update(remaining)
        return window, remaining

    def put(self, window: int, remaining: int) -> None:
        """Insert a window with its remaining capacity, unless it is full."""
        if remaining:
            self._windows[remaining].append(window)
            self._update(remaining)

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = remaining if self._windows[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit window index and offset for each length, in input order."""
    windows, num_windows = OpenWindows(capacity), 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit windows of {capacity}"
            )
        window, remaining = windows.take_tightest(length) or (num_windows, capacity)
        num_windows += window == num_windows
        windows.put(window, remaining - length)
        yield window, capacity - remaining


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split it into pieces of at most ``capacity``.

    Returns ``doc_id``, ``start`` (the token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). A null or empty text produces one piece with only the EOS
    token. Null ids are preserved, empty input returns no rows, and other columns are ignored.
    """
    encoder = broadcast(docs.sparkSession, Encoder(tokenizer_path))

    def tokenize_and_split(rows: pa.RecordBatch) -> list:
        ids, bounds = encoder.value.encode(rows["text"])
        tokens = Ragged(
            np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))
        )
        piece_indices = ragged_ranges(0, -(-tokens.sizes() // capacity))
        row_ids = piece_indices.owners()
        starts = piece_indices.values * capacity
        offsets = np.append(tokens.bounds[row_ids] + starts, len(tokens.values))
        buffers = map(
            pa.py_buffer, (offsets * ID_BYTES, tokens.values.astype("<u4", copy=False))
        )
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(row_ids), [None, *buffers]
        )
        return [
            rows["doc_id"].take(row_ids),
            starts,
            np.diff(offsets),
            tokens.sizes()[row_ids],
            packed,
        ]

    return map_slices(
        docs.select(col("doc_id").cast("long"), sanitize_text()),
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
        SLICE_BYTES,
    )


def estimate_shard_count(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> int:
    """Estimate the shard count without tokenizing, using bytes as an upper bound on tokens."""
    max_pieces = docs.agg(
        F.sum(floor(octet_length(sanitize_text()) / capacity) + 1)
    ).first()[0]
    return math.ceil((max_pieces or 1) / pieces_per_shard)


def place_pieces(
    pieces: DataFrame, num_shards: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Other columns are shuffled too, so omit ``ids`` if only the layout is needed. Pieces in a
    sequence are contiguous from offset 0, and sequence ids are unique but not consecutive.
    Identical rows are deduplicated, so a repeated document is packed once. Ties on length are
    broken by the other columns, which makes the layout deterministic across runs and retries.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in pieces.columns),
    ]
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        windows, offsets = np.array(
            list(best_fit(shard["length"].to_pylist(), capacity))
        ).T
        sequence_ids = pa.array(windows * num_shards + shard["sequence_id"].to_numpy())
        placed = shard.drop_columns("sequence_id").append_column(
            "sequence_id", sequence_ids
        )
        return placed.append_column("offset", pa.array(offsets))

    # Before packing, sequence_id holds the shard id, which is also the shard's first sequence id.
    sharded = pieces.withColumn("sequence_id", pmod(xxhash64("*"), num_shards))
    deduped = sharded.repartition("sequence_id").distinct()
    return deduped.groupBy("sequence_id").applyInArrow(pack_shard, schema)


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, the pieces' ``offsets`` and the padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    grouped = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    size = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    padded = rpad(
        ids, (size * ID_BYTES).cast("int"), lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
