from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfward import Inputs
from shelfward.sources.folders import staging
from shelfward.sources.keyed_table import KeyedTable
from shelfward.sources.publication import NotPublished, Publication
from shelfward.sources.schemas import MissingColumns
from tests.builders import TODAY, make_arrow_table, day, values, write_inputs
from tests.plans import physical_plan


def make_failing_df(spark):
    return spark.range(4).selectExpr("if(id = 3, raise_error('lost midway'), id) AS id")


def test_publish_is_atomic_across_tables(spark, tmp_path):
    output = Publication(spark, tmp_path)
    with pytest.raises(NotPublished):
        output.read("a")
    output.publish({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="lost midway"):
        output.publish({"a": spark.range(9), "b": make_failing_df(spark)})
    assert (output.read("a").count(), output.read("b").count()) == (1, 2)


def test_publish_replaces_release_without_affecting_existing_readers(spark, tmp_path):
    output = Publication(spark, tmp_path)
    output.publish({"a": spark.range(1), "b": spark.range(2)})
    previous_df = output.read("a")
    output.publish({"a": spark.range(5)})
    assert (previous_df.count(), output.read("a").count(), output.tables()) == (
        1,
        5,
        ["a"],
    )


def test_amend_replaces_only_the_named_part(spark, tmp_path):
    output = Publication(spark, tmp_path)
    output.publish({"a": spark.range(1)})
    output.amend("a", "extra", spark.range(10, 12))
    output.amend("a", "extra", spark.range(20, 21))
    assert values(output.read("a")) == [(0,), (20,)]
    assert values(output.read("a", ["extra"])) == [(20,)]
    assert values(spark.read.parquet(*output.superseded("a"))) == [(10,), (11,)]


@pytest.mark.parametrize(
    "scenarios", [[], ["base", "007", "a/b=c", " 模板 ", "NULL", "", None]]
)
def test_partitioned_tables_preserve_schema_and_values(spark, tmp_path, scenarios):
    df = spark.createDataFrame(
        [(name, 1) for name in scenarios], "scenario string, units int"
    )
    output = Publication(spark, tmp_path)
    output.publish({"a": df}, partition_by={"a": "scenario"})
    assert output.read("a").dtypes == df.dtypes
    assert values(output.read("a")) == values(df)


def test_keyed_table_keeps_latest_row_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], buckets=1, max_parts=3)
    expected = {}
    for version in range(7):
        table.upsert(
            spark.range(version, version + 3).selectExpr("id", f"{version} AS version")
        )
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert dict(values(table.read())) == expected
    assert values(table.read(matching=spark.range(2, 4))) == [(2, 2), (3, 3)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_key_lookup_prunes_other_buckets(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["id"], buckets=5).replace(
        spark.range(100).selectExpr("*", "0 AS n")
    )
    table = KeyedTable(spark, tmp_path, ["id"], buckets=99)
    key_df = spark.range(7, 8)
    for n in (1, 2):
        table.upsert(spark.range(50).selectExpr("*", f"{n} AS n"))
    assert physical_plan(table.read()).count("FileScan") <= 3
    (key_bucket,) = key_df.selectExpr("'_bucket=' || pmod(xxhash64(id), 5)").first()
    other_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != key_bucket
    ]
    assert len({file.parent.name for file in other_files}) == 4
    for file in other_files:
        # Deliberately corrupt the other buckets so that any read of their files fails.
        file.write_bytes(b"unreadable")
    assert values(table.read(matching=key_df)) == [(7, 2)]
    assert table.read(matching=key_df.limit(0)).isEmpty()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        values(table.read())


def test_only_large_upserts_trigger_full_compaction(spark, tmp_path):
    def make_batch(count, n):
        return spark.range(count).selectExpr(
            "*", f"{n} AS n", "sha2(string(id), 256) AS payload"
        )

    table = KeyedTable(spark, tmp_path, ["id"], buckets=5, max_parts=2)
    table.replace(make_batch(5000, 0))
    base_files = set(table.read().inputFiles())
    for count, n in ((40, 1), (0, 2), (30, 3), (1, 4)):
        table.upsert(make_batch(count, n))
        assert base_files < set(table.read().inputFiles())
    assert values(table.read().groupBy("n").count()) == [
        (0, 4960),
        (1, 10),
        (3, 29),
        (4, 1),
    ]
    table.upsert(make_batch(4000, 5))
    assert len(Publication(spark, tmp_path).parts("rows")) == 1 and table.revision == 5
    assert values(table.read().groupBy("n").count()) == [(0, 1000), (5, 4000)]


def test_keyed_table_ignores_a_replayed_revision(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(1).selectExpr("id", "'first' AS value"), revision=4)
    table.upsert(spark.range(1).selectExpr("id", "'replay' AS value"), revision=4)
    assert (table.revision, values(table.read())) == (4, [(0, "first")])


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path, spark_settings
):
    spark_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark_settings({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "other").write_text("kept")
    with staging(spark) as stage:
        assert all(str(tmp_path) in file for file in stage(spark.range(3)).inputFiles())
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


def test_inputs_prefer_run_date_partition(spark, tmp_path):
    write_inputs(tmp_path, product_stock=[{"sku": "undated"}])
    write_inputs(tmp_path / f"as_of={TODAY}", product_stock=[{"sku": "today"}])
    assert values(Inputs(spark, tmp_path, TODAY)["product_stock"], "sku") == [
        ("today",)
    ]
    assert values(Inputs(spark, tmp_path, day(1))["product_stock"], "sku") == [
        ("undated",)
    ]


def test_only_inspections_input_is_optional(spark, tmp_path):
    inputs = Inputs(spark, tmp_path, TODAY)
    inputs.verify("inspections")
    assert inputs["inspections"].isEmpty()
    with pytest.raises(FileNotFoundError, match="tracking_log"):
        inputs.verify("tracking_log")


def test_missing_column_raises_error(spark, tmp_path):
    incomplete = make_arrow_table("offer_catalog", [{}]).drop_columns("fnsku")
    pq.write_table(incomplete, tmp_path / "offer_catalog.parquet")
    with pytest.raises(MissingColumns, match="offer_catalog lacks the columns fnsku"):
        Inputs(spark, tmp_path, TODAY).verify("offer_catalog")
