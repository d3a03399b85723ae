"""Encode batches of texts as token ids, using a cache to tokenize each distinct word only once."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardmill.llm.words import Ragged

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker clears its cache when the cached words and token ids exceed this size.
CACHE_BYTES = 24 * 2**20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

WORDS_PER_CALL = 256


class Encoder:
    """Produces exactly the token ids of a ``tokenizers`` file, without adding special tokens.

    Plain byte-level BPE tokens never cross certain boundaries, so texts are split there and token
    ids are cached per word. Other tokenizers encode whole texts. Broadcast the encoder so that
    each Python worker reuses its cache across tasks.
    """

    def __init__(self, path: str | None = None):
        """Read the tokenizer at ``path``, or the default tokenizer in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = file.read_text(encoding="utf-8")
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return self._encode_whole(texts)
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        data = _to_byte_arrays(texts)
        boundaries = self._cuts(data)
        dict_encoded = _to_string_array(data.values, boundaries).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(boundaries, data.bounds)]
        # Release unused Arrow buffers, or each worker would retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return Ragged(ids.values.to_numpy(), bounds.astype(np.int64))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words, encoding and caching any misses.

        The hash table is built from ``words`` only, not from the whole cache.
        """
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses))]
        )
        return self._ids.take(cache_indices)

    def _load(self) -> None:
        # Disable parallelism: a task has one core, and each extra thread would keep its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._definition)
        self._by_word = _is_plain_byte_level(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[[*WIDE_SPACE_LEADS, ord("<")]] = False
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _cuts(self, data: Ragged) -> np.ndarray:
        """Return the byte offsets at which to split texts into words.

        Splits before the space or newline preceding a word, and between a-z and a comma or period.
        """
        before, after = data.values[:-1], data.values[1:]
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[:-2] = (
            (before == ord(" ")) | (before == ord("\n"))
        ) & self._begins_word[after]
        # Trailing whitespace never precedes a word, regardless of how the next text starts.
        is_boundary[data.bounds - 1] = False
        is_punctuation = (after == ord(",")) | (after == ord("."))
        is_boundary[1:-1] |= (
            is_punctuation & (before >= ord("a")) & (before <= ord("z"))
        )
        is_boundary[data.bounds] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate regular words for faster encoding, then split the ids by byte offset."""
        data = _to_byte_arrays(words)
        can_concat = np.asarray(
            pc.match_substring_regex(words, r"^[ \n][\pL\pN\pP\pS]+$")
        )
        is_merged = np.zeros(len(words) + 1, bool)
        is_merged[1:-1] = can_concat[:-1] & can_concat[1:]
        is_merged[::WORDS_PER_CALL] = False
        ids = self._encode_whole(
            _to_string_array(data.values, data.bounds[~is_merged])
        ).values
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), data.bounds, "right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_whole(self, texts: pa.Array, at_once: int = 64) -> Ragged:
        id_batches, sizes = [np.zeros(0, np.uint32)], [0]
        for start in range(0, len(texts), at_once):
            batch = texts[start : start + at_once].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
            )
            sizes += map(len, encodings)
        return Ragged(np.concatenate(id_batches), np.cumsum(sizes))


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a lossless byte-level BPE whose special tokens look like ``<|name|>``."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and token["content"].startswith("<")
            and not set(token["content"]) & set(" \n,.")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _to_byte_arrays(texts: pa.Array) -> Ragged:
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))
