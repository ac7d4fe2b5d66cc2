from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kerbline.errors import (
    MergeConflictError,
    SchemaMismatchError,
    UnknownVersionError,
    UnsafeRetentionError,
)
from kerbline.operators.history import History
from kerbline.operators.weights import net
from kerbline.queries import versions
from kerbline.schemas import EMPLOYMENT, TYPED_EMPLOYMENT
from kerbline.session import overriding
from kerbline.sources.datasets import read_dataset
from kerbline.tables.versioned import VersionedTable
from tests.comparing import to_multiset, get_parquet_size_bytes
from tests.odd_data import line, parse_utc


class FakeClock:
    def __init__(self):
        self.now = parse_utc("2024-01-01T12:00")

    def __call__(self) -> datetime:
        return self.now


def keys(df) -> list[int]:
    return sorted(key for (key,) in df.select("key").collect())


@pytest.fixture
def clock() -> FakeClock:
    return FakeClock()


@pytest.fixture
def table(spark, frame, tmp_path, clock) -> VersionedTable:
    """Return a table whose versions 0-2, written on 1-3 January, hold [1, 1], [1, 1, 2] and [2]."""
    table = VersionedTable(spark, str(tmp_path), clock).create(
        frame("key int", (1,), (1,))
    )
    clock.now += timedelta(days=1)
    table.append(frame("key int", (2,)))
    clock.now += timedelta(days=1)
    table.delete(F.col("key") == 1)
    return table


@pytest.fixture
def small_scale_session(spark):
    """Yield a separate session with small AQE partition sizes.

    Using an Observation makes a session unserializable, and models need a serializable one.
    """
    session = spark.newSession()
    partition_size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
    }
    with overriding(session, partition_size_conf):
        yield session


def test_all_versions_remain_readable_after_restore_and_compaction(
    spark, frame, table, tmp_path
):
    table.update(F.col("key") == 2, {"key": F.col("key") + 7})
    table.compact()
    table.restore(1)
    table.overwrite(frame("key int", (1,), (5,)))

    reopened = VersionedTable(spark, str(tmp_path))
    expected = [[1, 1], [1, 1, 2], [2], [9], [9], [1, 1, 2], [1, 5]]
    assert [keys(reopened.read(version)) for version in range(7)] == expected
    summary_df = reopened.history().summary().drop("committed_at", "change_rows")
    assert sorted(to_multiset(summary_df)) == [
        (0, "CREATE TABLE", 2, 0),
        (1, "INSERT", 1, 0),
        (2, "DELETE", 0, 2),
        (3, "UPDATE", 1, 1),
        (4, "OPTIMIZE", 0, 0),
        (5, "RESTORE", 3, 1),
        (6, "WRITE", 1, 2),
    ]


def test_reads_by_timestamp_and_rejects_unknown_versions_and_duplicate_create(
    frame, table
):
    assert keys(table.read(at="2024-01-02T12:00")) == [1, 1, 2]
    assert keys(table.read(at=date(2024, 1, 2))) == [1, 1]
    for invalid_call in (
        lambda: table.read(at=date(2024, 1, 1)),
        lambda: table.read(3),
        lambda: table.read(-1),
        lambda: table.restore(3),
    ):
        with pytest.raises(UnknownVersionError):
            invalid_call()
    with pytest.raises(FileExistsError):
        table.create(frame("key int"))


def test_ignores_orphan_files_from_failed_write(frame, table, tmp_path):
    frame("key int, weight long", (8, 1)).write.parquet(
        str(tmp_path / "changes/version_no=3")
    )
    assert keys(table.read()) == [2]
    assert table.restore(0) == 3
    assert keys(table.read()) == [1, 1]


def test_compaction_does_not_commit_orphan_files_from_failed_write(
    frame, table, tmp_path
):
    frame("key int, weight long", (2, -1)).write.parquet(
        str(tmp_path / "changes/version_no=3")
    )
    assert table.change_feed(table.compact()).isEmpty()
    table.restore(1)
    assert keys(table.read()) == [1, 1, 2]


@pytest.mark.parametrize(
    "fold",
    [
        VersionedTable.compact,
        lambda table: table.expire(timedelta(0), allow_short=True),
    ],
    ids=["compaction", "retention"],
)
def test_single_file_snapshot_is_aggregated_in_parallel(
    small_scale_session, tmp_path, monkeypatch, fold
):
    spark = small_scale_session
    table = VersionedTable(spark, str(tmp_path))
    observation = Observation()
    table.create(spark.range(3000).toDF("key")).append(spark.range(10).toDF("key"))

    def net_and_observe_tasks(changes):
        net_df = net(changes).withColumn("task", F.spark_partition_id())
        return net_df.observe(observation, F.collect_set("task").alias("tasks")).drop(
            "task"
        )

    with monkeypatch.context() as patch:
        patch.setattr("kerbline.tables.versioned.net", net_and_observe_tasks)
        fold(table)
    assert len(observation.get["tasks"]) == 3
    (snapshot,) = (tmp_path / "snapshots").iterdir()
    assert len(list(snapshot.glob("*.parquet"))) == 1
    assert keys(table.read()) == sorted([*range(3000), *range(10)])


def test_compacted_file_is_splittable_across_tasks(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create(spark.range(600_000).select(F.xxhash64("id").alias("key"))).compact()
    (file,) = (tmp_path / "snapshots").rglob("*.parquet")
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "500kb"}):
        partition_counts_df = (
            spark.read.parquet(str(file)).groupBy(F.spark_partition_id()).count()
        )
        assert sorted(n for _, n in partition_counts_df.collect()) == [
            100_000,
            250_000,
            250_000,
        ]


def test_empty_table_can_be_compacted(table):
    table.delete(F.lit(True))
    assert keys(table.read(table.compact())) == []


def test_named_table_enforces_schema_and_tracks_versions(spark, frame, name, tmp_path):
    def get_line_numbers() -> list[int]:
        rows = spark.newSession().sql(f"SELECT line_number FROM {name}").collect()
        return sorted(number for (number,) in rows)

    table = VersionedTable(spark, str(tmp_path), name=name).declare(TYPED_EMPLOYMENT)
    states = [get_line_numbers()]
    for write in (
        lambda: table.insert(
            frame(EMPLOYMENT, line(line_number=100), line(gender="x" * 11))
        ),
        lambda: table.insert(frame(EMPLOYMENT, *[line(line_number=101)] * 12)),
        lambda: table.insert(frame(EMPLOYMENT, line(line_number=102))),
        lambda: table.delete(F.col("line_number") == 101),
        lambda: table.update(F.col("line_number") == 102, {"line_number": 99}),
        VersionedTable(spark, str(tmp_path)).compact,
    ):
        write()
        states.append(get_line_numbers())
    inserted = [100, *[101] * 12]
    assert states == [
        [],
        [100],
        inserted,
        [*inserted, 102],
        [100, 102],
        [99, 100],
        [99, 100],
    ]

    named_table = VersionedTable.named(spark, name)
    day = date(2023, 7, 12)
    after_delete_df = named_table.read(4).select("line_number", "date_inserted")
    assert to_multiset(after_delete_df) == to_multiset([(100, day), (102, day)])
    violations_df = named_table.quarantined(1).select(F.inline("refusals"))
    assert to_multiset(violations_df) == {("gender", "too_long", "x" * 11): 1}
    with pytest.raises(PySparkException, match="gender takes at most 10"):
        named_table.update(F.lit(True), {"gender": "x" + " " * 10})
    with pytest.raises(FileExistsError):
        VersionedTable(spark, str(tmp_path / "other"), name=name)


def test_catalog_entry_for_converted_folder_reflects_every_write(
    spark, frame, name, tmp_path
):
    frame("key int", (1,), (2,)).write.parquet(str(tmp_path / "plain"))
    table = VersionedTable(spark, str(tmp_path / "history"), name=name)
    table.adopt(str(tmp_path / "plain"))
    assert keys(spark.table(name)) == [1, 2]
    table.delete(F.col("key") == 1)
    assert keys(spark.table(name)) == [2]
    table.expire(timedelta(0), allow_short=True)
    assert keys(spark.table(name)) == [2]


def test_replace_schema_restarts_history_and_keeps_versions(
    spark, frame, table, name, tmp_path
):
    named_table = VersionedTable(spark, str(tmp_path), name=name)
    string_df = frame("key string", ("x",))
    with pytest.raises(SchemaMismatchError):
        named_table.overwrite(string_df)
    assert named_table.overwrite(string_df, replace_schema=True) == 3
    with pytest.raises(SchemaMismatchError):
        named_table.append(frame("key int", (1,)))
    named_table.append(string_df)
    assert keys(spark.table(name)) == ["x", "x"]
    assert keys(named_table.read(at="2024-01-02T12:00")) == [1, 1, 2]
    summary_df = named_table.history().summary()
    assert to_multiset(summary_df.select("version_no", "rows_added")) == to_multiset(
        [(3, 1), (4, 1)]
    )
    named_table.restore(1)
    assert keys(spark.table(name)) == [1, 1, 2]
    assert named_table.expiring(timedelta(0)).count() == 5


def test_small_writes_store_only_affected_rows(spark, tmp_path):
    df = spark.range(200_000).withColumn("value", F.hash("id"))
    table = VersionedTable(spark, str(tmp_path)).create(df)
    size_before = get_parquet_size_bytes(tmp_path)
    table.update(F.col("id") == 5, {"value": 0})
    table.delete(F.col("id") == 6)
    table.merge(df.filter("id % 500 = 0").withColumn("value", F.lit(0)), "id")
    assert get_parquet_size_bytes(tmp_path) < 1.02 * size_before


def test_retried_merge_quarantines_conflicts_only_once(frame, table, monkeypatch):
    def fail(*_, **__):
        raise ConnectionError("failure made up for the test")

    source_df = frame("key int", (2,), (2,), (3,))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_commit", fail)
        table.merge(source_df, "key", strict=False)
    version = table.merge(source_df, "key", strict=False)
    assert (keys(table.read()), keys(table.quarantined(version))) == ([2, 3], [2, 2])


def test_retention_keeps_version_current_at_cutoff(table, clock, tmp_path):
    clock.now = parse_utc("2024-01-09T13:00")
    assert to_multiset(table.expiring().select("version_no")) == {(0,): 1}
    assert keys(table.read(0)) == [1, 1]
    assert table.expire() == table.expire() == []
    assert (keys(table.read(1)), keys(table.read())) == ([1, 1, 2], [2])
    assert [path.name for path in (tmp_path / "changes").iterdir()] == ["version_no=2"]
    with pytest.raises(UnknownVersionError):
        table.read(0)
    table.restore(1)
    assert keys(table.read()) == [1, 1, 2]


def test_reopened_table_reports_expired_folders_without_deleting_them(
    spark, table, tmp_path
):
    reopened = VersionedTable(spark, str(tmp_path))
    with pytest.raises(UnsafeRetentionError):
        reopened.expire(timedelta(hours=5))
    expired_folders = reopened.expire(timedelta(0), allow_short=True)
    assert len(expired_folders) == len(list((tmp_path / "changes").iterdir())) == 3
    assert keys(reopened.read()) == [2]


def test_each_version_is_read_with_its_own_schema(frame, table):
    evolved_df = frame("key int, note string", (3, "new"))
    with pytest.raises(SchemaMismatchError):
        table.append(evolved_df)
    table.append(evolved_df, merge_schema=True)
    table.update(F.col("note").isNull(), {"note": "old"})
    assert to_multiset(table.read()) == to_multiset([(2, "old"), (3, "new")])
    assert to_multiset(table.read(2)) == {(2,): 1}


def test_merge_stores_only_changed_rows(spark, frame, tmp_path):
    schema = "key int, value int"
    df = frame(schema, (1, 0), (1, 5), (2, 0), (3, 0))
    table = VersionedTable(spark, str(tmp_path)).create(df)
    with pytest.raises(MergeConflictError):
        table.merge(frame(schema, (2, 1), (2, 1)), "key")
    version = table.merge(frame(schema, (1, None), (2, 0), (4, 0)), "key")
    assert to_multiset(
        table.change_feed(version).select("key", "value", "weight")
    ) == to_multiset([(1, 0, -1), (1, 5, -1), (1, None, 2), (4, 0, 1)])


def test_conversion_and_later_writes_do_not_modify_source_files(spark, frame, tmp_path):
    folder = tmp_path / "plain"
    frame("key int", (1,), (1,), (2,)).write.parquet(str(folder))
    mtimes_before = {path: path.stat().st_mtime_ns for path in folder.iterdir()}
    table = VersionedTable(spark, str(tmp_path / "history")).adopt(str(folder))
    assert not list((tmp_path / "history/changes").iterdir())
    table.delete(F.col("key") == 2)
    assert (keys(table.read(0)), keys(table.read())) == ([1, 1, 2], [1, 1])
    table.expire(timedelta(0), allow_short=True)
    assert {path: path.stat().st_mtime_ns for path in folder.iterdir()} == mtimes_before


def test_metadata_column_names_are_reserved(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="weight"):
        VersionedTable(spark, str(tmp_path)).create(frame("key int, Weight int"))


class TestRecordedHistory:
    @pytest.fixture
    def history(self, spark, odd_data) -> History:
        dataset_names = ("employment_changes", "employment_commits")
        return History(*(read_dataset(spark, odd_data, name) for name in dataset_names))

    def test_retention_preserves_retained_versions_and_is_idempotent(self, history):
        retained = history.retained("2023-12-20")
        for version in (8, 21):
            assert to_multiset(retained.as_of(version)) == to_multiset(
                history.as_of(version)
            )
        assert to_multiset(retained.retained("2023-12-20").changes) == to_multiset(
            retained.changes
        )
        with pytest.raises(UnknownVersionError):
            retained.as_of(7)
        with pytest.raises(UnsafeRetentionError):
            history.retained("2023-12-20", timedelta(hours=167))

    def test_imported_history_restores_to_same_rows(self, spark, history, tmp_path):
        table = VersionedTable(spark, str(tmp_path)).import_history(history)
        assert table.restore(3) == 22
        assert (
            to_multiset(table.read())
            == to_multiset(table.read(3))
            == to_multiset(history.as_of(3))
        )

    def test_partitioning_changes_by_version_preserves_results(
        self, spark, history, tmp_path
    ):
        history.changes.write.partitionBy("version_no").parquet(
            str(tmp_path / "changes")
        )
        partitioned = History(
            spark.read.parquet(str(tmp_path / "changes")), history.commits
        )
        assert to_multiset(partitioned.as_of(8)) == to_multiset(history.as_of(8)) != {}

    def test_retention_without_commits_returns_no_changes(self, spark, no_data):
        assert versions.retention_apply(spark, no_data).isEmpty()

    def test_uncommitted_version_cannot_be_read(self, spark, odd_data):
        with pytest.raises(UnknownVersionError):
            versions.as_of_version(spark, odd_data, version=5)

    def test_timestamp_before_first_commit_is_logged(self, spark, odd_data, caplog):
        assert versions.as_of_timestamp(spark, odd_data, date(2020, 1, 1)).isEmpty()
        assert "no version at 2020-01-01" in caplog.text
