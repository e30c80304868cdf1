"""Test byte-level BPE against tiktoken. Texts, small vocabularies and invalid IDs are synthetic."""

import random
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfward.llm import byte_bpe
from shelfward.llm.arrays import lengths_to_offsets
from shelfward.llm.bpe_transducer import Decoder, Encoder
from shelfward.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.builders import values
from tests.llm.corpus import documents, make_random_text
from tests.plans import physical_plan

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u2003\u3000.,'aZé1٣中😀\u0301",
    "  ",
    "'s",
    "'LL",
    " the",
    "ing",
]


@pytest.fixture(scope="module")
def encoder(multilingual_ranks):
    return Encoder(multilingual_ranks)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(encoder, multilingual_ids, texts):
    encoded = byte_bpe._encode_texts(
        pa.array(texts), encoder, regex.compile(SPLIT_PATTERN)
    )
    assert encoded.to_pylist() == list(map(multilingual_ids, texts))


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    reference = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    expected = reference.decode(reference.encode_ordinary(all_chars))
    assert not set(byte_bpe._pretokenize(all_chars, regex.compile(kind))) ^ set(
        expected
    )


def test_code_points_newer_than_tiktoken_split_as_symbols(encoder, multilingual_ids):
    texts = ["\U000323b0's", "it\ua7ce'll do", "1\U00011de0't"]
    encoded = byte_bpe._encode_texts(
        pa.array(texts), encoder, regex.compile(SPLIT_PATTERN)
    )
    assert encoded.to_pylist() == list(map(multilingual_ids, texts))


def test_word_cache_is_bounded_and_does_not_change_ids(
    multilingual_ranks, multilingual_ids
):
    fresh_encoder = Encoder(multilingual_ranks)
    pattern = regex.compile(SPLIT_PATTERN)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "_MAX_WORDS", 30)
        for text in (
            make_random_text(0, 20),
            make_random_text(0, 20),
            make_random_text(1, 200),
            "z" * 99,
        ):
            ids = byte_bpe._encode_texts(pa.array([text]), fresh_encoder, pattern)
            assert ids.to_pylist() == [multilingual_ids(text)]
            cache = byte_bpe._get_word_id_cache(fresh_encoder, pattern)
            assert 0 < len(cache) <= 30 and b"z" * 99 not in cache


@pytest.mark.parametrize("max_states", [10_000, 7])
def test_handles_arbitrary_rank_order_and_tokens_unreachable_by_merges(max_states):
    for rng in map(random.Random, range(30)):
        tokens = (bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60))
        ranks = BYTE_VOCAB | {
            token: 256 + n for n, token in enumerate(dict.fromkeys(tokens))
        }
        reference = tiktoken.Encoding(
            "small", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        texts = ["".join(rng.choices("aabc", k=rng.randint(0, 25))) for _ in range(40)]
        small_encoder = Encoder(ranks, max_states)
        encoded = byte_bpe._encode_texts(
            pa.array(texts), small_encoder, regex.compile(".+")
        )
        assert encoded.to_pylist() == list(map(reference.encode_ordinary, texts))
        assert len(small_encoder._states) <= max_states


@pytest.mark.parametrize(
    "word",
    ["a" * 5000, " " * 5000, make_random_text(0, 800).replace(" ", ""), "中文" * 900],
    ids=len,
)
def test_streaming_encoder_emits_tokens_with_bounded_lag(
    encoder, multilingual_ranks, multilingual_ids, word
):
    token_lengths = {rank: len(token) for token, rank in multilingual_ranks.items()}
    steps = list(encoder.stream(word.encode()))
    assert list(chain(*steps)) == multilingual_ids(word)
    emitted_bytes = np.cumsum([sum(map(token_lengths.get, ids)) for ids in steps])
    assert (np.arange(len(steps)) - emitted_bytes).max() < 64


def test_decoder_buffers_incomplete_utf8_sequences():
    stream = Decoder(BYTE_VOCAB).stream("a😀".encode() + b"\xe4\xb8")
    assert list(stream) == ["a", "", "", "", "😀", "", "", "\ufffd"]


PARTIAL_UTF8_TOKENS = [
    *BYTE_VOCAB,
    b"\x9f\x98",
    b"\x80a\xe4",
    b"\xb8\xad\xf0\x9f",
    "é中".encode(),
]
UTF8_EDGE_CASE_IDS = [
    *b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe4\xed\xf0\xf4\xf5",
    256,
    257,
    258,
    259,
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(UTF8_EDGE_CASE_IDS)), min_size=1, max_size=4))
def test_decoder_matches_python_utf8_decoding(sequences):
    decoder = Decoder({token: n for n, token in enumerate(PARTIAL_UTF8_TOKENS)})
    expected = [
        b"".join(PARTIAL_UTF8_TOKENS[n] for n in ids).decode(errors="replace")
        for ids in sequences
    ]
    flat_ids = np.array(list(chain(*sequences)), int)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    assert decoder.decode(flat_ids, offsets).to_pylist() == expected
    assert ["".join(decoder.stream(ids)) for ids in sequences] == expected


def test_edge_case_rows_round_trip_without_shuffle(spark, rank_file, multilingual_ids):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice 😀"),
        (3, "twice 😀"),
        (3, "unlike"),
    ]
    rows += [
        (4, f"{make_random_text(0, 50)}\n" * 2000),
        (5, "z" * 20_000),
        (6, "<|endoftext|>"),
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS ids")
    codec = ByteBpe(spark, rank_file)
    decoded = codec.decode(codec.encode(docs))
    assert decoded.columns == docs.columns and "Exchange" not in physical_plan(decoded)
    assert values(decoded, "doc_id", "text", "ids", "key") == [
        (doc_id, text or "", multilingual_ids(text or ""), "extra")
        for doc_id, text in rows
    ]
    single_pass_df = codec.round_trip(docs).select("doc_id", "decoded", "ids")
    assert physical_plan(single_pass_df).count("apply(") == 1
    assert values(single_pass_df) == values(decoded, "doc_id", "text", "ids")
    assert codec.decode(codec.encode(docs.limit(0))).isEmpty()


def test_handles_null_and_unknown_ids_and_invalid_utf8(
    spark, rank_file, multilingual_ids
):
    codec, (a,) = ByteBpe(spark, rank_file), multilingual_ids("a")
    id_lists = [None, [], [a, None, a], [-1], [10**12]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<long>"
    ).coalesce(1)
    texts = [text for _, text in values(codec.decode(df), "n", "text")]
    assert texts == ["", "", "a\ufffda", "\ufffd", "\ufffd"]
    invalid_utf8_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert values(codec.encode(invalid_utf8_df), "ids") == [
        (multilingual_ids("a\ufffdb"),)
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        ByteBpe(spark, tmp_path / "ranks")
