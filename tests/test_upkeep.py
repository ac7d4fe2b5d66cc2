"""Tests for rewriting layer tables between runs and listing replaced table generations."""

from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.errors import TableBusyError
from kerbline.plans.environment import LAYERS
from kerbline.plans.layered_load import LayeredLoad
from kerbline.plans.upkeep import compact_layers, refresh_layers, rollback_deliveries
from kerbline.queries.upkeep import table_cleanup_preview
from kerbline.schemas import BRONZE_TRAFFIC, DELIVERIES, TRAFFIC
from kerbline.sources.landing import write_to_landing
from kerbline.streaming.flows import run_flows
from kerbline.streaming.tables import StreamTable
from kerbline.tables.cleanup import list_replaced_generations
from kerbline.tables.folders import append_files
from kerbline.tables.keyed import KeyedTable
from tests.comparing import to_multiset
from tests.failures import interrupt_next_batch
from tests.odd_data import count, parse_utc


@pytest.fixture
def load(environment) -> LayeredLoad:
    return LayeredLoad(environment, "2024-03-05")


@pytest.fixture
def send(frame, environment):
    def land_file(file_id: int, *record_ids: int) -> None:
        text = "\n".join(["header", *map(str, record_ids)])
        delivery_df = frame(
            DELIVERIES, (file_id, "feed.csv", parse_utc("2024-03-01"), text)
        )
        write_to_landing(delivery_df, environment.landing("traffic"))

    return land_file


@pytest.fixture
def load_ids(frame, load):
    """Return a function that appends the given record IDs to bronze and loads silver and gold."""

    def run(*record_ids: int | None) -> None:
        df = frame(
            BRONZE_TRAFFIC, *(count(record_id=record_id) for record_id in record_ids)
        )
        append_files(df, load.environment.feed_table("bronze", "traffic").path)
        load.run(["silver", "gold"], ["traffic"])

    return run


def get_layer_record_ids(load: LayeredLoad) -> list[list[int]]:
    """Return the sorted record IDs in each layer's traffic table, queried by name with SQL."""
    table_names = (
        load.environment.feed_table(layer, "traffic").name for layer in LAYERS
    )
    dfs = (
        load.environment.spark.sql(f"SELECT record_id FROM {name}")
        for name in table_names
    )
    return [sorted(record_id for (record_id,) in df.collect()) for df in dfs]


def test_load_continues_after_compaction_without_old_files(spark, load, send):
    for file_id in (1, 2):
        send(file_id, file_id, 7)
        load.run(feeds=["traffic"])
    compactions = compact_layers(load, feeds=["traffic"]).values()
    assert [(stats.before.files > 1, stats.after.files) for stats in compactions] == [
        (True, 1)
    ] * 3
    for layer in LAYERS:
        table = load.environment.feed_table(layer, "traffic")
        spark.sql(f"DROP VIEW {table.name}")
        for file in Path(table.path).rglob("*.parquet"):
            file.unlink()
    send(3, 3, 7)
    load.run(feeds=["traffic"])
    assert get_layer_record_ids(load) == [
        [1, 2, 3, 7, 7, 7],
        [1, 2, 3, 7],
        [1, 2, 3, 7],
    ]


def test_second_compaction_skips_full_size_files(spark, stream_table):
    df = spark.range(20_000, numPartitions=6).select(F.xxhash64("id").alias("key"))
    table = stream_table("keys").create(df.schema)
    compacted_folders = []
    for batch_id in range(2):
        table.put_batch(df, batch_id)
        assert table.compact(target_file_bytes=200_000).after.files == batch_id + 1
        compacted_folders.append(table.rewritten())
    assert compacted_folders[1][:1] == compacted_folders[0]
    assert to_multiset(table.read()) == to_multiset(df.union(df))


def test_interrupted_rollback_completes_on_retry(frame, load, send, monkeypatch):
    send(1, 1, 7)
    send(2, 2, 7)
    load.run(feeds=["traffic"])
    rollback_df = frame("file_id int", (1,))
    original_rewrite = StreamTable.rewrite

    def fail_gold_rewrite(table: StreamTable, *args) -> None:
        if table.name.endswith("gold_traffic"):
            raise ConnectionError("failure made up for the test")
        original_rewrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StreamTable, "rewrite", fail_gold_rewrite)
        rollback_deliveries(load, rollback_df)
    for _ in range(2):
        rollback_deliveries(load, rollback_df)
    send(1, 1)
    send(3, 3)
    load.run(feeds=["traffic"])
    assert get_layer_record_ids(load) == [[2, 3, 7]] * 3


def test_later_loads_deduplicate_on_columns_set_by_refresh(environment, load, send):
    for file_id in (1, 2):
        send(file_id, file_id, 7)
        LayeredLoad(environment).run(feeds=["traffic"])
    with pytest.raises(ValueError, match="colour"):
        load.record_compared_columns(["colour"])
    refresh_layers(load, TRAFFIC.names)
    send(3, 3, 7)
    LayeredLoad(environment).run(feeds=["traffic"])
    assert get_layer_record_ids(load) == [
        [1, 2, 3, 7, 7, 7],
        [1, 2, 3, 7],
        [1, 2, 3, 7],
    ]


def test_null_ids_do_not_trigger_full_scan_of_refreshed_silver(load, load_ids):
    load_ids(1, 2, None)
    refresh_layers(load, TRAFFIC.names)
    silver, gold = (
        load.environment.feed_table(layer, "traffic") for layer in ("silver", "gold")
    )

    def read_ids_by_file(folder: str) -> dict[Path, set[int]]:
        files = Path(folder.removeprefix("file:")).rglob("*.parquet")
        return {
            file: set(pq.read_table(file)["record_id"].to_pylist()) for file in files
        }

    load_ids(3, None)
    for file, ids in read_ids_by_file(silver.append_folder()).items():
        if 3 in ids:
            # Deliberately corrupt the file so that any load that opens it fails.
            file.write_bytes(b"damaged")
    load_ids(4, None, 0)
    assert to_multiset(gold.read().select("record_id")) == to_multiset(
        (n,) for n in (0, 0, 1, 2, 3, 4)
    )
    (rewritten_folder,) = silver.rewritten()
    assert [ids for ids in read_ids_by_file(rewritten_folder).values() if 0 in ids] == [
        {0}
    ]


def test_null_and_zero_ids_are_deduplicated_separately_across_refreshes(load, load_ids):
    for record_ids in ((), (None, None, -1, 1)):
        load_ids(*record_ids)
        refresh_layers(load, TRAFFIC.names)
    load_ids(None, 0, 0, -1, 2)
    compact_layers(load, feeds=["traffic"])
    load_ids(None, 0, 1)
    for layer in ("silver", "gold"):
        layer_df = load.environment.feed_table(layer, "traffic").read()
        assert to_multiset(layer_df.select("record_id")) == to_multiset(
            (n,) for n in (-1, 0, 0, 1, 2)
        )


def test_rewrite_is_atomic_and_rejected_while_batch_is_pending(frame, stream_table):
    source = stream_table("source").create(StructType.fromDDL("key int"))
    table = stream_table("to")
    flow = table.appending(source.stream())
    append_files(frame("key int", (1,)), source.path)
    interrupt_next_batch(flow)
    with pytest.raises(TableBusyError):
        table.rewrite(table.read(), "early")
    run_flows(flow)
    with pytest.raises(PySparkException):
        table.rewrite(table.read().select(F.expr("int(key / 0) AS key")), "failing")
    for key in (2, 3):
        table.rewrite(table.read().select(F.expr("10 * key AS key")), "tenfold")
        append_files(frame("key int", (key,)), source.path)
        run_flows(flow)
    assert to_multiset(table.read()) == to_multiset([(100,), (20,), (3,)])


def test_cleanup_preview_lists_replaced_generations_with_sizes(spark, small_data):
    updates_df = spark.read.parquet(f"{small_data}/employment_updates.parquet")
    initial_df = updates_df.filter(
        "changed_at IS NULL OR changed_at < '2023-11-10T00:00:00Z'"
    )
    generations = table_cleanup_preview(spark, small_data).toArrow().to_pylist()
    weeks = [parse_utc("2023-11-10") + timedelta(weeks=week) for week in range(4)]
    get_lifecycle = itemgetter("table_name", "written_at", "replaced_at", "expired")
    assert to_multiset(map(get_lifecycle, generations)) == to_multiset(
        (table, weeks[week], weeks[week + 1], week < 2)
        for table in ("updates", "industry_totals")
        for week in range(3)
    )
    assert {
        g["table_name"]: g["row_count"]
        for g in generations
        if g["written_at"] == weeks[0]
    } == {
        "updates": initial_df.count(),
        "industry_totals": initial_df.select("industry").distinct().count(),
    }
    assert all(g["file_count"] > 0 and g["size_bytes"] > 0 for g in generations)


def test_keyed_table_upserts_are_listed_as_replaced_only_after_compaction(
    spark, frame, tmp_path
):
    df = frame("key int, value int", (1, 1), (2, 2))
    table = KeyedTable(spark, str(tmp_path), df.schema, "key", ["value"])
    table.seed(df.limit(0))
    table.upsert(df, "first")
    assert list_replaced_generations(spark, str(tmp_path), "2100-01-01").isEmpty()
    table.compact()
    files = sorted(tmp_path.rglob("*"))
    generations_df = list_replaced_generations(spark, str(tmp_path), "2100-01-01")
    assert to_multiset(generations_df.select("row_count", "expired")) == to_multiset(
        [(0, True), (2, True)]
    )
    assert sorted(tmp_path.rglob("*")) == files
