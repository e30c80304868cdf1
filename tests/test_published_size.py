"""Tests for the compression of published tables."""

import pyarrow.parquet as pq

from shelfward.sources.publication import Publication
from tests.builders import values


def test_published_tables_are_compressed_with_zstandard(spark, tmp_path):
    output = Publication(spark, tmp_path)
    df = spark.range(9).selectExpr("id", "'a' AS scenario")
    output.publish({"plan": df}, partition_by={"plan": "scenario"})
    output.amend("plan", "more", df)
    files = tmp_path.rglob("*.parquet")
    row_groups = [
        group
        for file in files
        for group in pq.read_metadata(file).to_dict()["row_groups"]
    ]
    assert {
        column["compression"] for group in row_groups for column in group["columns"]
    } == {"ZSTD"}
    assert values(output.read("plan")) == values(df.union(df))
