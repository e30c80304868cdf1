"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from shelfward.llm.runtime import ship_package

_MAX_KNOWN_WORDS = 1_500_000
_WORDS_PER_CALL = 8192


class Vocabulary:
    """A tokenizer that is broadcast to executors. Only the driver needs access to its file."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        ship_package(spark)
        definition = Path(path).read_text(encoding="utf-8")
        self.size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending ``end_id`` to each text.

        Texts must not be null. No other special token is added.
        """
        ids, offsets = _encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """Produces the same ids as the underlying tokenizer, but caches them per distinct word.

    Byte-level BPE never merges across pre-token boundaries, so a text can be split at any position
    that is guaranteed to be one. All other tokenizers bypass the cache and receive full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_words:
            return self._from_library(texts)
        data, text_offsets = flatten_bytes(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries_of(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, tokenizing and caching any misses."""
        if len(self._words) > _MAX_KNOWN_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            keep_count = _MAX_KNOWN_WORDS // 2
            self._words, self._bounds = (
                self._words[:keep_count],
                self._bounds[: keep_count + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, offsets = self._from_library(new_words.cast(pa.string()))
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate((self._bounds, len(self._ids) + offsets[1:]))
        self._ids = np.concatenate((self._ids, ids))
        return cache_indices

    def _from_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for start, end in pairwise(
            [*range(0, len(texts), _WORDS_PER_CALL), len(texts)]
        ):
            batch = texts[start:end].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return _CachingEncoder(definition)


def _supports_word_splitting(definition: dict) -> bool:
    """Check for plain byte-level BPE with no added tokens that word splitting could break."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n,.")
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition.get("added_tokens", [])
        )
    )


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets at which the byte-level pre-tokenizer always splits.

    These are text boundaries, a space or line feed after a non-whitespace character, and a comma
    or period after an ASCII letter.
    """
    before, after = data[:-1], data[1:]
    is_non_space = before > 0x20
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    is_non_space[1:] &= data[:-2] != 0xC2
    is_non_space[2:] &= data[:-3] - np.uint8(0xE1) > 2
    is_letter = (before | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(",")) | (after == ord(".")))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
