"""Test that sequence packing round-trips exactly and the segment tree matches a linear search."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows
from wardmill.llm import jobs, packing, tokens


def get_tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 60_000)
    fragments = [*"  \n\n\t\r.,'<!\0\x1c\x85\xa0  　 ", "\n\n", "'s", "'ll", "..."]
    fragments += "the The word é ß 漢字 😀 123 — £ ́ <|endoftext|> s t".split()
    rng = random.Random(0)
    encoder = tokens.Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for size in (1, 0, 3, 40, 40, 40, 200):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, size))) for _ in range(500)
        ]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        for i, text in enumerate(texts):
            assert (
                encoded.run(i).tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_assigns_each_piece_to_fullest_bin_that_fits(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    remaining_capacity = defaultdict(lambda: capacity)
    for length, (bin_id, offset) in zip(
        lengths, packing.best_fit(lengths, capacity), strict=True
    ):
        min_remaining = min(
            (free for free in remaining_capacity.values() if free >= length),
            default=capacity,
        )
        assert remaining_capacity[bin_id] == min_remaining == capacity - offset
        remaining_capacity[bin_id] -= length


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    texts = dict(enumerate(prose(seed, rng.randint(1, 60)) for seed in range(400)))
    texts |= {
        400: None,
        401: "",
        402: prose(0, 20_000),
        403: " a" * 63,
        404: " a" * 64,
        None: "x",
    }
    docs = with_conflicting_columns(documents(spark, [*texts.items(), (5, texts[5])]))
    n_shards = packing.estimate_shard_count(docs, 64, pieces_per_shard=2000)
    placed_pieces = packing.place_pieces(
        packing.cut_pieces(docs, capacity=64), n_shards, 64
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(placed_pieces, 64).collect()
    }

    restored = defaultdict(list)
    piece_lengths = defaultdict(list)
    for piece in placed_pieces.orderBy("start").collect():
        assert piece.start == len(restored[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        piece_lengths[piece.doc_id].append(piece.length)
    placed_pieces.unpersist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert restored == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in texts.items()
    }
    assert all(set(lengths[:-1]) <= {64} for lengths in piece_lengths.values())
    for row in sequences.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 64
        )
    assert n_shards > 1
    assert sum(map(len, restored.values())) > 0.98 * 64 * len(sequences)


def test_layout_has_checksums_and_is_independent_of_row_order(spark):
    docs = documents(spark, [" a" * (i % 5 * 100) for i in range(60)])
    layout = collect_sorted_rows(jobs.build_sequence_layout(docs))
    assert layout[0][:5] == (0, 0, 1, zlib.crc32(bytes(4)), 1)
    assert layout == collect_sorted_rows(
        jobs.build_sequence_layout(docs.orderBy(-docs["doc_id"]).repartition(3))
    )
    assert jobs.build_sequence_layout(docs.limit(0)).count() == 0
