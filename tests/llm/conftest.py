import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from shelfward.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from shelfward.llm.queries import byte_bpe


@pytest.fixture(autouse=True)
def few_partitions(spark_settings):
    spark_settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_folder):
    return byte_bpe(spark, tokenizer_folder)


@pytest.fixture(scope="session")
def library_ids(tokenizer_folder):
    """Return a reference function that encodes a whole text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def rank_file(tokenizer_folder) -> Path:
    return tokenizer_folder / "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="session")
def multilingual_ranks(rank_file):
    return parse_ranks(rank_file.read_bytes())


@pytest.fixture(scope="session")
def multilingual_ids(multilingual_ranks):
    """Return a reference function that encodes a whole text with tiktoken."""
    return tiktoken.Encoding(
        "multilingual",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=multilingual_ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that a result and its intermediates use no Python UDFs, cross or nested loop joins."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    def check_plans(result):
        assert written_dfs
        for df in (*written_dfs, result):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return check_plans


@pytest.fixture
def most_rows_stored(monkeypatch):
    """Report the maximum row count among tables written in the test that have a given column."""
    tables = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        original_parquet(writer, path, **options)
        tables.append(pq.read_table(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda column: max(
        len(table) for table in tables if column in table.column_names
    )
