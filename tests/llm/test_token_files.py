from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfward.llm import stream_vbyte, tokenization
from shelfward.llm.arrays import lengths_to_offsets
from shelfward.llm.token_files import read_token_files, write_token_files
from tests.builders import values
from tests.llm.corpus import documents, make_random_text

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000.,'aZé1中😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, library_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts), end_id=7)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        library_ids(text) + [7] for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenization, "_MAX_KNOWN_WORDS", 50)
    for text in [make_random_text(seed % 3, 60) for seed in range(7)]:
        assert vocabulary.encode(pa.array([text]), 0)[0].tolist() == library_ids(
            text
        ) + [0]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tokenizer_folder):
    path = tokenizer_folder / "word_bpe_49k.json"
    text = "Some  Words, it's\ntrue."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    ids, _ = tokenization.Vocabulary(spark, path).encode(pa.array([text]), 1)
    assert ids.tolist() == expected + [1]


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 256, 65536, 2**32 - 1, 255]), lengths_to_offsets([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [
        bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255, 0, 0, 0])
    ]
    with pytest.raises(ValueError, match="do not fit"):
        stream_vbyte.decode(control, pa.array([data[0].as_py()[:-1]]), np.array([5]))


@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)), min_size=1))
def test_stream_vbyte_round_trips(sequences):
    flat = list(chain(*sequences))
    counts = np.array([len(sequence) for sequence in sequences])
    control, data = stream_vbyte.encode(
        np.array(flat, np.uint32), lengths_to_offsets(counts)
    )
    assert stream_vbyte.decode(control, data, counts).tolist() == flat
    assert (
        stream_vbyte.decode(control[-1:], data[-1:], counts[-1:]).tolist()
        == sequences[-1]
    )


def test_token_files_round_trip_in_doc_id_order(
    spark, spark_settings, tmp_path, vocabulary, library_ids
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, make_random_text(0, 40_000)),
    ]
    rows += [(10 * n, make_random_text(n, n)) for n in range(1, 60)]
    write_token_files(
        documents(spark, reversed(rows)), str(tmp_path), vocabulary, end_id=0
    )

    ids = [library_ids(text) + [0] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    assert values(read_token_files(spark, str(tmp_path))) == [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(rows, offsets, ids)
    ]

    tables = [
        pq.ParquetFile(file).read()
        for file in sorted(tmp_path.glob("tokens/*/*.parquet"))
    ]
    stored = pa.concat_tables(tables)
    assert len(tables) > 1 and stored["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in rows
    ]
    assert sum(map(len, stored["data"].to_pylist())) < 1.2 * sum(map(len, ids))
    ranks = pq.read_table(tmp_path / "ranks").sort_by("rank")
    counts = np.bincount(list(chain(*ids)))
    assert ranks["id"].to_pylist() == sorted(
        np.flatnonzero(counts), key=lambda token_id: -counts[token_id]
    )


def test_duplicate_doc_ids_are_written_in_deterministic_order(
    spark, tmp_path, vocabulary
):
    rows = [(1, "one text"), (1, "and another one")]
    results = []
    for name, input_rows in (("a", rows), ("b", rows[::-1])):
        write_token_files(
            documents(spark, input_rows), f"{tmp_path}/{name}", vocabulary, end_id=0
        )
        results.append(values(read_token_files(spark, f"{tmp_path}/{name}")))
    assert results[0] == results[1] and len(results[0]) == 2


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, end_id=0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, [(1, "a")]), str(tmp_path), vocabulary, end_id=0
        )
