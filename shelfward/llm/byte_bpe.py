"""Byte-level BPE encoding and decoding of DataFrame columns.

Both operations are row-wise and need no shuffle. The vocabulary (about 1 MB) is broadcast, and each
Python worker builds the :mod:`shelfward.llm.bpe_transducer` transitions it needs on demand.
"""

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from shelfward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    chunk_slices,
)
from shelfward.llm.bpe_transducer import Decoder, Encoder
from shelfward.llm.runtime import apply_text_udf, ship_package
from shelfward.llm.tokenization import find_word_boundaries

# Pre-tokens: contractions, words, numbers, symbols and whitespace. Merges never span two of them.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16, the version tiktoken uses for pre-tokenization.
_NEWER_CHARACTERS = re.compile(
    r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f]"
)
_NEVER_ASSIGNED = "\uffff"

_IDS_PER_STEP = 1 << 20
# Together these limit each worker's word cache to about 100 MB.
_MAX_WORDS, _MAX_WORD_BYTES = 500_000, 24


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a rank file with one base64 token and its id per line.

    The file is only needed on the driver. The vocabulary must include all 256 single-byte tokens.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ):
        content = Path(path).read_bytes()
        if sum(len(token) == 1 for token in parse_ranks(content)) < 256:
            raise ValueError(f"{path} lacks a token for some bytes")
        ship_package(spark)
        self._rank_file = spark.sparkContext.broadcast(content)
        self._pattern = pattern

    def encode(self, df: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        """Encode the ``text`` column, adding or replacing ``ids``. Duplicate rows are preserved.

        Each pattern match is encoded independently, with no special tokens. Null or empty text
        produces an empty array. Time and memory are linear in text length, regardless of word
        length. Invalid UTF-8 is treated as U+FFFD. Letters and numbers are classified according to
        Unicode 16.
        """
        rank_file = self._rank_file
        pattern = self._pattern

        def encode(texts: pa.Array) -> pa.Array:
            return _encode_texts(
                texts, _encoder(rank_file.value), regex.compile(pattern)
            )

        return df.withColumn(ids, apply_text_udf(df, text, encode, "array<int>"))

    def decode(self, df: DataFrame, ids: str = "ids", text: str = "text") -> DataFrame:
        """Decode the ``ids`` column, adding or replacing ``text``.

        A null or empty array produces an empty string. Null ids, unknown ids and incomplete UTF-8
        characters decode to U+FFFD.
        """
        rank_file = self._rank_file

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _load_decoder(rank_file.value)
            for batch in batches:
                lengths = batch.value_lengths().to_numpy()
                for chunk in chunk_slices(lengths_to_offsets(lengths), _IDS_PER_STEP):
                    flat_ids = batch[chunk].flatten().fill_null(-1).to_numpy()
                    yield decoder.decode(flat_ids, lengths_to_offsets(lengths[chunk]))

        return df.withColumn(
            text, arrow_udf(decode, "string")(coalesce(df[ids], F.array()))
        )

    def round_trip(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Encode and then decode the ``text`` column, adding ``ids`` and ``decoded`` columns.

        Equivalent to :meth:`encode` followed by :meth:`decode`, but uses one Python worker per task
        instead of two.
        """
        rank_file = self._rank_file
        pattern = self._pattern

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode_texts(
                texts, _encoder(rank_file.value), regex.compile(pattern)
            )
            flat_ids = ids.values.to_numpy()
            offsets = ids.offsets.to_numpy()
            decoded = _load_decoder(rank_file.value).decode(flat_ids, offsets)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        result_col = apply_text_udf(
            df, text, encode_and_decode, "ids array<int>, decoded string"
        )
        return df.withColumns(
            {"ids": result_col["ids"], "decoded": result_col["decoded"]}
        )


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-id mapping."""
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    return {b64decode(token): int(rank) for token, rank in entries}


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    """Return the encoder, cached per Python worker so its transitions are reused across tasks."""
    return Encoder(parse_ranks(rank_file))


@lru_cache(maxsize=1)
def _load_decoder(rank_file: bytes) -> Decoder:
    return Decoder(parse_ranks(rank_file))


def _pretokenize(text: str, pattern: regex.Pattern) -> Iterator[str]:
    """Split text into pattern matches, treating characters added after Unicode 16 as unassigned."""
    masked_text = (
        text if text.isascii() else _NEWER_CHARACTERS.sub(_NEVER_ASSIGNED, text)
    )
    return (
        text[match.start() : match.end()] for match in pattern.finditer(masked_text)
    )


class _WordIdCache(dict):
    """Cache of packed token ids by word, computed by the transducer on a cache miss.

    Only short words are cached, and the cache is cleared when full. This bounds memory without
    affecting output.
    """

    def __init__(self, encoder: Encoder, pattern: regex.Pattern):
        self._encoder, self._pattern = encoder, pattern

    def __missing__(self, word: bytes) -> bytes:
        ids = array("i")
        for pretoken in _pretokenize(word.decode(errors="replace"), self._pattern):
            ids.fromlist(self._encoder.encode(pretoken.encode()))
        packed_ids = ids.tobytes()
        if len(word) <= _MAX_WORD_BYTES:
            if len(self) >= _MAX_WORDS:
                self.clear()
            self[word] = packed_ids
        return packed_ids


@lru_cache(maxsize=1)
def _get_word_id_cache(encoder: Encoder, pattern: regex.Pattern) -> _WordIdCache:
    return _WordIdCache(encoder, pattern)


def _encode_texts(
    texts: pa.Array, encoder: Encoder, pattern: regex.Pattern
) -> pa.Array:
    """Encode each text as a list of token ids.

    With the default pattern, texts are first split at guaranteed pre-token boundaries so that each
    distinct word is pre-tokenized and encoded only once.
    """
    data, text_offsets = flatten_bytes(texts)
    word_offsets = (
        find_word_boundaries(data, text_offsets)
        if pattern.pattern == SPLIT_PATTERN
        else text_offsets
    )
    words = to_binary_array(data, word_offsets).dictionary_encode()
    cache = _get_word_id_cache(encoder, pattern)
    encoded = [cache[word] for word in words.dictionary.to_numpy(zero_copy_only=False)]
    word_indices = words.indices.to_numpy()
    lengths = np.fromiter(map(len, encoded), np.int64) // 4
    gather_indices = concat_ranges(
        lengths_to_offsets(lengths)[word_indices], lengths[word_indices]
    )
    ids = np.frombuffer(b"".join(encoded), np.int32)[gather_indices]
    id_offsets = lengths_to_offsets(lengths[word_indices])[
        np.searchsorted(word_offsets, text_offsets)
    ]
    return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)
