import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haulbook.jobs.incremental import load_clean_vehicles
from haulbook.schemas import CLEAN_ROWS, INT, STRING, schema_of
from haulbook.sinks.folders import overwrite_folder, overwrite_partitions
from haulbook.sinks.jdbc_table import JdbcTable
from haulbook.sinks.keyed_table import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.expected import expected_rows
from tests.support.sessions import get_final_plan

SCHEMA = schema_of(name=STRING, amount=INT)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["name"], SCHEMA)


@pytest.fixture
def database_url(spark, tmp_path):
    """Return a JDBC URL for an embedded in-memory database, using Spark's bundled Derby (no server needed)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, spark):
    if request.param == "parquet":
        return request.getfixturevalue("keyed")
    return JdbcTable(
        spark, request.getfixturevalue("database_url"), "amounts", ["name"], SCHEMA
    )


def content(table):
    return sorted(table.read().collect(), key=repr)


def test_replace_overwrites_all_rows_for_a_key_and_is_idempotent(table, rows):
    assert content(table) == []
    table.replace(rows(), rows(("a", 1), ("a", 2), ("b", 3), ("c", None)))
    for _ in range(2):
        table.replace(rows(("b", None), ("z", None)), rows(("a", 5), ("d", 6)))
        assert content(table) == [("a", 5), ("c", None), ("d", 6)]
    table.replace(rows(), rows(("b", 7)))
    assert content(table) == [("a", 5), ("b", 7), ("c", None), ("d", 6)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(), rows(("a", 1)))
    amount = (
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("executor lost"))
        .cast("int")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="executor lost"):
        table.replace(
            rows(("a", None)),
            spark.range(100).select(F.lit("a").alias("name"), amount.alias("amount")),
        )
    assert content(table) == [("a", 1)]
    table.replace(rows(), rows(("b", 2)))
    assert content(table) == [("a", 1), ("b", 2)]


def test_snapshot_without_success_marker_is_ignored(keyed, rows, tmp_path):
    keyed.upsert(rows(("a", 1)))
    no_marker_writer = rows(("a", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "table" / "000000002.snapshot"))
    keyed.upsert(rows(("b", 3)))
    assert content(keyed) == [("a", 1), ("b", 3)]


def test_changes_are_compacted_without_affecting_earlier_reads(keyed, rows):
    keyed.upsert(rows(("a", 0), (None, 0), ("gone", 0)))
    initial_read = keyed.read()
    for amount in range(1, 19):
        keyed.upsert(rows((None, amount), ("gone", -1)), deleted=F.col("amount") < 0)
    assert content(keyed) == [("a", 0), (None, 18)]
    assert len(keyed.superseded()) == 17
    assert [row.amount for row in initial_read.collect()] == [0, 0, 0]


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    spark, keyed, rows
):
    keyed.overwrite(
        spark.range(50_000).select(F.col("id").alias("name"), F.lit(0).alias("amount"))
    )
    for i in range(1, 21):
        keyed.upsert(
            rows((str(i), -1), (str(i - 1), i), (None, i)), deleted=F.col("amount") < 0
        )
        keyed.upsert(rows((str(100 + i), -1)), deleted=F.lit(True))

    expected_changes = {(str(i - 1), i) for i in range(1, 21)} | {(None, 20)}
    assert set(keyed.read().filter("amount != 0").collect()) == expected_changes
    assert keyed.read().count() == 50_000 - 21 + 1
    folders = [name for name in keyed.folder.names() if name[0].isdigit()]
    assert [name for name in folders if name.endswith("snapshot")] == [
        "000000001.snapshot"
    ]
    assert len(folders) - len(keyed.superseded()) <= 16


def test_keyed_table_rejects_path_with_incompatible_data(spark, keyed, tmp_path):
    with pytest.raises(ValueError, match="other keys or columns"):
        KeyedTable(spark, keyed.folder.path, ["amount"], SCHEMA)
    with pytest.raises(ValueError, match="not a keyed table"):
        KeyedTable(spark, str(tmp_path), ["name"], SCHEMA)


def test_overwrite_folder_rejects_keyed_table_path(keyed, rows):
    keyed.upsert(rows(("a", 1)))
    with pytest.raises(ValueError, match="is a keyed table"):
        overwrite_folder(rows(("b", 2)), keyed.folder.path)
    assert content(keyed) == [("a", 1)]


def test_clean_vehicles_load_into_a_database(spark, odd_dir, database_url):
    target = JdbcTable(spark, database_url, "clean_rows", ["vehicle_id"], CLEAN_ROWS)
    load_clean_vehicles(spark, odd_dir, target, processed_before="2025-02-01")
    assert_same_rows(
        load_clean_vehicles(spark, odd_dir, target),
        expected_rows("load_clean_vehicles", odd_dir),
    )


def test_oversized_text_raises_with_column_name_and_leaves_table_unchanged(
    spark, rows, database_url
):
    table = JdbcTable(
        spark, database_url, "short_names", ["name"], SCHEMA, text_length=40
    )
    table.replace(rows(), rows(("a", 1)))
    with pytest.raises(ValueError, match="name holds 41 characters"):
        table.replace(rows(("a", 1)), rows(("b" * 41, 2)))
    assert table.read().collect() == [("a", 1)]


@pytest.mark.parametrize("key", ["name", "amount"])
def test_partitioned_jdbc_read_returns_each_row_once(spark, rows, database_url, key):
    names = [
        *(f"{letter}{number}" for letter in "aB_" for number in range(60)),
        "",
        "it's",
        "back\\",
        "é",
        "a b",
    ]
    expected = [(name, i - 90) for i, name in enumerate(names)]
    table = JdbcTable(
        spark, database_url, "amounts", [key], SCHEMA, {"numPartitions": "6"}
    )
    table.replace(rows(), rows(*expected))
    actual = table.read().withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert len({row.task for row in actual}) == 6


def test_sql_injection_in_table_name_is_rejected(spark, database_url):
    with pytest.raises(ValueError, match="plain table name"):
        JdbcTable(spark, database_url, "amounts; DROP TABLE x", ["name"], SCHEMA)


def test_overwrite_partitions_clears_targets_without_new_rows_and_keeps_others(
    rows, tmp_path
):
    overwrite_partitions(
        rows(("a", 1), ("b", 2), ("c", 3)), str(tmp_path), "name", "abc"
    )
    assert sorted(
        overwrite_partitions(rows(("a", 4)), str(tmp_path), "name", "abz").collect()
    ) == [("a", 4), ("c", 3)]


def test_compaction_does_not_broadcast_changed_keys(keyed, rows, monkeypatch):
    def write_spy(table, df, after=None, original_write=KeyedTable._write):
        plans.append(get_final_plan(df))
        original_write(table, df, after)

    plans = []
    records = [(f"name {i:02}", i) for i in range(18)]
    monkeypatch.setattr(KeyedTable, "_write", write_spy)
    for record in records:
        keyed.upsert(rows(record))
    keyed.compact()
    assert len(plans) == len(records) + 2
    assert not any("Broadcast" in plan for plan in plans)
    assert content(keyed) == records
