import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.errors import SchemaMismatchError
from kerbline.functions.columns import file_position_hash
from kerbline.plans.backfill import backfill_year, read_yearly_gold, write_yearly_gold
from kerbline.schemas import BRONZE_TRAFFIC
from kerbline.session import overriding
from kerbline.tables.folders import append_files, rewrite_folder
from kerbline.tables.keyed import KeyedTable
from kerbline.tables.managed import Table
from kerbline.tables.sorted_export import read_sorted, write_sorted
from tests.comparing import to_multiset, get_parquet_size_bytes
from tests.odd_data import count

KEY_VALUE_SCHEMA = "key int, value int"


def failing(rows):
    return rows.withColumn(
        "value", F.raise_error("failure made up for the test").cast("int")
    )


@pytest.fixture
def table(spark, frame, name, tmp_path) -> Table:
    table = Table(
        spark, name, str(tmp_path / "table"), StructType.fromDDL(KEY_VALUE_SCHEMA)
    )
    table.append(frame(KEY_VALUE_SCHEMA, (1, 10), (2, 20)))
    return table


class TestTable:
    def test_rejected_and_failed_writes_leave_table_unchanged(self, frame, table):
        extra_column_df = frame("key int, more int", (3, 1))
        wrong_type_df = frame("key string, more int", ("3", 1))
        with pytest.raises(SchemaMismatchError, match="more"):
            table.append(extra_column_df)
        with pytest.raises(SchemaMismatchError, match="key"):
            table.append(wrong_type_df, merge_schema=True)
        with pytest.raises(SchemaMismatchError):
            table.overwrite(wrong_type_df)
        with pytest.raises(PySparkException):
            table.overwrite(failing(table.read()))
        with pytest.raises(PySparkException):
            table.append(failing(extra_column_df), merge_schema=True)
        assert to_multiset(table.read()) == to_multiset([(1, 10), (2, 20)])

    def test_merged_schema_is_visible_to_other_sessions(self, spark, frame, table):
        table.append(frame("more string, KEY int", ("x", 3)), merge_schema=True)
        df = spark.newSession().table(table.name)
        assert to_multiset(df) == to_multiset(
            [(1, 10, None), (2, 20, None), (3, None, "x")]
        )

    def test_replaced_schema_is_consistent_by_name_and_by_path(
        self, spark, frame, table
    ):
        table.overwrite(frame("key string", ("x",)), replace_schema=True)
        by_name = spark.table(table.name)
        by_path = spark.read.parquet(table.location)
        assert to_multiset(by_name) == to_multiset(by_path) == {("x",): 1}

    def test_reopening_recovers_latest_snapshot_after_catalog_entry_is_dropped(
        self, spark, frame, table, tmp_path
    ):
        table.overwrite(table.read().filter("key <> 1"))
        table.append(frame("more int", (5,)), merge_schema=True)
        with pytest.raises(PySparkException):
            table.overwrite(failing(table.read()))
        spark.sql(f"DROP TABLE {table.name}")
        reopened = Table(
            spark,
            table.name,
            str(tmp_path / "table"),
            StructType.fromDDL(KEY_VALUE_SCHEMA),
        )
        assert to_multiset(reopened.read()) == to_multiset(
            [(2, 20, None), (None, None, 5)]
        )

    def test_reopening_preserves_varchar_lengths(self, spark, frame, name, tmp_path):
        schema = StructType.fromDDL("code varchar(2)")
        Table(spark, name, str(tmp_path), schema).append(frame("code string", ("TA",)))
        spark.sql(f"DROP TABLE {name}")
        assert Table(spark, name, str(tmp_path), schema).schema == schema

    def test_instance_deletes_only_its_own_superseded_snapshots(
        self, spark, table, tmp_path
    ):
        table.overwrite(table.read())
        reopened = Table(spark, table.name, str(tmp_path / "table"), table.schema)
        for _ in range(3):
            reopened.overwrite(reopened.read())
        versions = {
            int(path.name.split("-")[1]) for path in (tmp_path / "table").iterdir()
        }
        assert versions == {0, 1, 3, 4}

    def test_compaction_minimizes_file_count_and_preserves_rows(self, spark, table):
        ids_df = spark.range(40_000, numPartitions=24)
        table.append(
            ids_df.select(F.hash("id").alias("key"), F.hash("id", "id").alias("value"))
        )
        expected_rows = to_multiset(table.read())
        target_bytes = 100_000
        compaction = table.compact(target_bytes)
        assert (
            compaction.after.files
            == math.ceil(compaction.before.size_bytes / target_bytes)
            < 24
        )
        assert to_multiset(table.read()) == expected_rows
        assert table.compact(target_file_bytes=100).after == compaction.after


class TestKeyedTable:
    @pytest.fixture
    def keyed(self, spark, frame, tmp_path) -> KeyedTable:
        schema = StructType.fromDDL(KEY_VALUE_SCHEMA)
        keyed_table = KeyedTable(
            spark, str(tmp_path), schema, "key", ["value"], compact_every=3
        )
        keyed_table.seed(frame(KEY_VALUE_SCHEMA, (1, 0), (1, 0), (11, 0), (None, 0)))
        return keyed_table

    def test_upserts_do_not_rewrite_base_files_until_compaction(self, frame, keyed):
        base_files = set(keyed.read().inputFiles())
        for value in (1, 2, 3, 4):
            keyed.upsert(
                frame(KEY_VALUE_SCHEMA, (1, value), (42, value)), f"delivery-{value}"
            )
            assert to_multiset(keyed.read()) == to_multiset(
                [*[(1, value)] * 2, (42, value), (11, 0), (None, 0)]
            )
            assert (base_files <= set(keyed.read().inputFiles())) == (value < 3)

    def test_sparse_upsert_avoids_write_amplification(self, spark, tmp_path):
        df = spark.range(200_000).withColumn("value", F.hash("id"))
        keyed_table = KeyedTable(spark, str(tmp_path), df.schema, "id", ["value"])
        keyed_table.seed(df)
        initial_bytes = get_parquet_size_bytes(tmp_path)
        keyed_table.upsert(df.filter("id % 500 = 0"), "scattered")
        assert initial_bytes < get_parquet_size_bytes(tmp_path) < 1.01 * initial_bytes

    def test_replays_and_stale_rows_leave_table_unchanged(self, frame, keyed):
        newer_df = frame(KEY_VALUE_SCHEMA, (11, 5), (None, 5))
        older_df = frame(KEY_VALUE_SCHEMA, (11, 4))
        for df, batch_id in (
            (newer_df, "a"),
            (older_df, "b"),
            (newer_df, "a"),
            (older_df, "b"),
        ):
            keyed.upsert(df, batch_id)
        keyed.seed(frame(KEY_VALUE_SCHEMA, (11, 0)))
        assert to_multiset(keyed.read().filter("key = 11")) == {(11, 5): 1}
        assert to_multiset(keyed.quarantined()) == {(None, 5): 1}


class TestFolders:
    def test_failed_rewrite_preserves_existing_rows(self, spark, frame, tmp_path):
        folder = str(tmp_path / "rows")
        frame(KEY_VALUE_SCHEMA, (1, 10)).write.parquet(folder)
        with pytest.raises(PySparkException):
            rewrite_folder(spark, folder, failing)
        assert to_multiset(spark.read.parquet(folder)) == {(1, 10): 1}

    def test_rewrite_with_empty_result_preserves_schema(self, spark, frame, tmp_path):
        folder = tmp_path / "rows"
        frame(KEY_VALUE_SCHEMA, (1, 10)).write.parquet(str(folder))
        rewrite_folder(spark, str(folder), lambda df: df.filter("key = 2"))
        assert spark.read.parquet(str(folder)).columns == ["key", "value"]
        assert list(tmp_path.iterdir()) == [folder]

    def test_append_ignores_uncommitted_output_from_failed_write(
        self, spark, frame, tmp_path
    ):
        frame(KEY_VALUE_SCHEMA, (9, 9)).write.parquet(
            str(tmp_path / "_temporary/0/task_1_0001_m_000000")
        )
        append_files(frame(KEY_VALUE_SCHEMA, (1, 10)), str(tmp_path))
        assert to_multiset(spark.read.parquet(str(tmp_path))) == {(1, 10): 1}


def test_sorted_export_splits_skewed_keys_and_preserves_tied_ranks(
    spark, frame, tmp_path, workspace
):
    keys = [None] * 70 + list(range(-5, 40)) + [7] * 4000 + [39] * 30
    frame("key long", *zip(keys)).write.parquet(str(tmp_path / "input"))
    df = spark.read.parquet(str(tmp_path / "input"))
    export_path = str(tmp_path / "export")
    small_files_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with overriding(spark, small_files_conf):
        write_sorted(df, "key", export_path, file_position_hash())

    keys_by_file = {
        path: pq.read_table(path)["key"].to_pylist()
        for path in sorted(Path(export_path).rglob("*.parquet"))
    }
    sorted_keys = sorted(keys, key=lambda key: -math.inf if key is None else key)
    assert [
        key for file_keys in keys_by_file.values() for key in file_keys
    ] == sorted_keys
    assert sum(7 in file_keys for file_keys in keys_by_file.values()) > 1
    assert [path.parent.name for path in keys_by_file] == [
        f"_range={n:010d}" for n in range(len(keys_by_file))
    ]
    expected_ranks = [(key, sorted_keys.index(key) + 1) for key in keys]
    assert to_multiset(
        read_sorted("key", export_path, df.schema, workspace)
    ) == to_multiset(expected_ranks)


def test_backfill_overwrites_only_target_year_partition(spark, frame, tmp_path):
    initial_rows = [count(year=2021), count(year=None)]
    bronze_df = frame(
        BRONZE_TRAFFIC, *initial_rows, count(year=2021, hour=9), count(year=0, hour=9)
    )
    write_yearly_gold(frame(BRONZE_TRAFFIC, *initial_rows), str(tmp_path))
    original_files = sorted((tmp_path / "year=2021").iterdir())
    for _ in range(2):
        backfill_year(bronze_df, str(tmp_path), 0)
    assert to_multiset(read_yearly_gold(spark, str(tmp_path)).select("year")) == {
        (2021,): 1,
        (0,): 2,
    }
    assert sorted((tmp_path / "year=2021").iterdir()) == original_files
