import os
import struct
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.schemas import DELIVERIES, POPULATION
from kerbline.session import overriding
from kerbline.sources.csv import stream_csv
from kerbline.sources.landing import write_to_landing
from kerbline.streaming import dedup
from kerbline.streaming.dedup import build_dedup_append_flow, deduplicate
from kerbline.streaming.expectations import (
    build_expectations_flow,
    aggregate_rule_metrics,
)
from kerbline.streaming.flows import Schedule, run_flows
from kerbline.streaming.joins import JoinSide, build_join_flow, key_bucket
from kerbline.streaming.resends import build_file_dedup_flow
from kerbline.streaming.totals import (
    build_committed_totals_flow,
    build_incremental_totals_flow,
    build_complete_totals_flow,
)
from kerbline.streaming.upserts import build_upsert_flow
from kerbline.tables.folders import append_files
from kerbline.tables.keyed import KeyedTable
from tests.comparing import to_multiset
from tests.failures import fail_before_commit, interrupt_next_batch
from tests.odd_data import NAN, files, parse_utc

KEY_VALUE_SCHEMA = "key long, value long"


def corrupt_files(paths) -> None:
    """Overwrite files with invalid data so that any flow reading them fails."""
    for path in paths:
        path.write_bytes(b"damaged")


@pytest.fixture
def inbox(frame, stream_table):
    """Provide a factory that returns a source stream and a function to append rows to it."""

    def create_source(schema: str, table_name: str = "source"):
        table = stream_table(table_name).create(StructType.fromDDL(schema))
        return table.stream(), lambda *rows: append_files(
            frame(schema, *rows), table.path
        )

    return create_source


@pytest.fixture
def target(stream_table):
    return stream_table("target")


class TestSchedules:
    def test_processing_time_run_stops_without_waiting_for_next_trigger(
        self, spark, landing, target
    ):
        flow = target.appending(stream_csv(spark, str(landing), POPULATION))
        (landing / "a.csv").write_text("Country,Citizens\nIndia,10\n")
        start_time = time.monotonic()
        for _ in range(2):
            run_flows(flow, schedule=Schedule.every("1 hour"))
        assert time.monotonic() - start_time < 60
        assert to_multiset(target.read()) == {("India", 10): 1}
        assert not spark.streams.active

    def test_processing_time_run_continues_after_replaying_failed_batch(
        self, spark, landing, target
    ):
        flow = target.appending(stream_csv(spark, str(landing), POPULATION))
        (landing / "a.csv").write_text("Country,Citizens\nIndia,10\n")
        interrupt_next_batch(flow)
        (landing / "b.csv").write_text("Country,Citizens\nPeru,3\n")
        run_flows(flow, schedule=Schedule.every("500 milliseconds"))
        assert to_multiset(target.read()) == to_multiset([("India", 10), ("Peru", 3)])

    def test_new_file_with_old_modification_time_is_loaded(
        self, spark, landing, target
    ):
        flow = target.appending(stream_csv(spark, str(landing), POPULATION))
        (landing / "a.csv").write_text("Country,Citizens\nIndia,10\n")
        run_flows(flow)
        (landing / "b.csv").write_text("Country,Citizens\nPeru,3\n")
        os.utime(landing / "b.csv", (1, 1))
        run_flows(flow)
        assert to_multiset(target.read()) == to_multiset([("India", 10), ("Peru", 3)])

    def test_all_batches_are_reported_despite_progress_retention_limit(
        self, spark, landing, target
    ):
        for index in range(4):
            (landing / f"{index}.csv").write_text("Country,Citizens\nIndia,10\n")
        flow = target.appending(
            stream_csv(spark, str(landing), POPULATION, maxFilesPerTrigger="1")
        )
        with overriding(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
            assert [batch.batch_id for batch in run_flows(flow)] == [0, 1, 2, 3]

    def test_run_preserves_session_config(self, spark, inbox, target):
        stream, _ = inbox(KEY_VALUE_SCHEMA)
        original_conf = spark.conf.getAll
        run_flows(target.appending(stream))
        assert spark.conf.getAll == original_conf


class TestDeduplication:
    @pytest.mark.parametrize("in_state", [True, False])
    def test_equal_floats_are_duplicates_regardless_of_bit_pattern(
        self, inbox, target, in_state
    ):
        (other_nan,) = struct.unpack(">d", bytes.fromhex("fff8000000000001"))
        stream, append_rows = inbox("length double, note string")
        if in_state:
            flow = target.appending(deduplicate(stream, ["LENGTH"]))
        else:
            flow = build_dedup_append_flow(stream, target, ["LENGTH"])
        append_rows((0.0, "first"), (NAN, "first"), (None, "first"), (None, "first"))
        run_flows(flow)
        append_rows(
            (-0.0, "again"), (other_nan, "again"), (None, "again"), (1.0, "new")
        )
        run_flows(flow)
        assert to_multiset(target.read().select("note")) == {("first",): 3, ("new",): 1}

    def test_digest_is_computed_only_for_candidate_duplicates(
        self, inbox, target, monkeypatch
    ):
        original_digested = dedup._digested

        def digest_or_fail(df, columns):
            digest = F.when(F.col("key") == 5, F.col("_digest")).otherwise(
                F.raise_error("wasted")
            )
            return original_digested(df, columns).withColumn("_digest", digest)

        monkeypatch.setattr(dedup, "_digested", digest_or_fail)
        stream, append_rows = inbox("key long, note string")
        flow = build_dedup_append_flow(stream, target, ["key", "note"], "key")
        for rows in (
            [(2, "a"), (5, "a"), (8, "a")],
            [(1, "a"), (5, "a"), (5, "b"), (9, "a")],
        ):
            append_rows(*rows)
            run_flows(flow)
        assert to_multiset(target.read()) == to_multiset(
            [*((key, "a") for key in (1, 2, 5, 8, 9)), (5, "b")]
        )

    def test_hash_collisions_do_not_drop_distinct_rows(self, inbox, target):
        stream, append_rows = inbox(KEY_VALUE_SCHEMA)
        flow = build_dedup_append_flow(stream, target, ["key", "value"])
        for rows in ([(1, None)], [(1, None), (None, 1)]):
            append_rows(*rows)
            run_flows(flow)
        assert to_multiset(target.read()) == to_multiset([(1, None), (None, 1)])

    def test_null_keys_do_not_cause_extra_pass_over_batch(
        self, inbox, target, monkeypatch
    ):
        original_unseen = dedup._unseen
        compared_batches = []

        def record_compared_rows(df, *args):
            compared_batches.append(to_multiset(df.select("key", "value")))
            return original_unseen(df, *args)

        monkeypatch.setattr(dedup, "_unseen", record_compared_rows)
        stream, append_rows = inbox(KEY_VALUE_SCHEMA)
        flow = build_dedup_append_flow(stream, target, ["key", "value"], "key")
        for rows in (
            [(1, 1), (None, 1)],
            [(2, 2), (None, 2)],
            [(1, 1), (None, 1), (3, 3)],
        ):
            append_rows(*rows)
            run_flows(flow)
        assert compared_batches == [
            to_multiset([(None, 2)]),
            to_multiset([(1, 1), (None, 1), (3, 3)]),
        ]
        assert to_multiset(target.read()) == to_multiset(
            [(1, 1), (2, 2), (3, 3), (None, 1), (None, 2)]
        )

    def test_null_key_lookup_scans_only_null_key_directories(self, inbox, target):
        stream, append_rows = inbox(KEY_VALUE_SCHEMA)
        flow = build_dedup_append_flow(stream, target, ["key", "value"], "key")
        append_rows((1, 1), (None, 1))
        run_flows(flow)
        (non_null_key_dir,) = Path(target.path).glob("by_key~1~1~*")
        corrupt_files(non_null_key_dir.glob("*.parquet"))
        append_rows((2, 2), (None, 1), (None, 2))
        run_flows(flow)
        null_key_df = target.spark.read.parquet(f"{target.path}/by_key~null~*")
        assert to_multiset(null_key_df) == to_multiset([(None, 1), (None, 2)])

    def test_filled_keys_match_rows_written_without_fill_value(self, inbox, target):
        stream, append_rows = inbox(KEY_VALUE_SCHEMA)
        for key, fill_value in ((1, None), (2, 0)):
            append_rows((0, 7), (key, 7))
            run_flows(
                build_dedup_append_flow(
                    stream, target, ["key", "value"], "key", filler=fill_value
                )
            )
        assert to_multiset(target.read()) == to_multiset([(0, 7), (1, 7), (2, 7)])

    def test_writes_exactly_once_across_edge_case_empty_and_replayed_batches(
        self, inbox, target
    ):
        stream, append_rows = inbox("key long, note string")
        flow = build_dedup_append_flow(stream, target, ["key", "note"], "key")
        null_key_rows = [(None, None), (None, "")]
        keyed_rows = [(0, None), (0, ""), (-1, "a"), (-1, "A")]
        for rows in (
            [],
            null_key_rows * 2,
            null_key_rows + keyed_rows * 2,
            null_key_rows + keyed_rows,
        ):
            append_rows(*rows)
            fail_before_commit(flow)
            run_flows(flow)
        assert to_multiset(target.read()) == to_multiset(null_key_rows + keyed_rows)
        assert not list(Path(target.path).glob("_*"))

    def test_null_event_times_match_only_other_null_event_times(self, inbox, target):
        stream, append_rows = inbox("key int, time timestamp")
        flow = build_dedup_append_flow(
            stream, target, ["key"], "time", timedelta(days=10)
        )
        event_time = parse_utc("2024-01-01")
        for rows in ([(1, event_time), (2, None)], [(1, None), (2, event_time)]):
            append_rows(*rows, (3, event_time), (4, None))
            run_flows(flow)
        assert to_multiset(target.read().select("key")) == {
            (1,): 2,
            (2,): 2,
            (3,): 1,
            (4,): 1,
        }

    def test_large_input_file_is_split_into_multiple_partitions(
        self, spark, stream_table, monkeypatch
    ):
        df = spark.range(600_000, numPartitions=1).select(
            "id", F.xxhash64("id").alias("a")
        )
        df = df.withColumn("b", F.xxhash64("a"))
        source = stream_table("large").create(df.schema)
        partition_counts = []
        append_files(df, source.path)
        (file,) = Path(source.path).glob("*.parquet")
        assert pq.read_metadata(file).num_row_groups == 3

        def record_partition_count(batch_df, _):
            partition_counts.append(batch_df.rdd.getNumPartitions())
            return batch_df

        monkeypatch.setattr(dedup, "least_of_equals", record_partition_count)
        with overriding(spark, {"spark.sql.files.minPartitionNum": "1"}):
            run_flows(
                build_dedup_append_flow(
                    source.stream(), stream_table("unique"), df.columns
                )
            )
        assert partition_counts == [2]

    def test_deduplicates_within_time_window_and_accepts_late_rows(self, inbox, target):
        stream, append_rows = inbox("key int, time timestamp")
        flow = build_dedup_append_flow(
            stream, target, ["key"], "time", timedelta(days=10)
        )

        def run_batch(*rows: tuple[int, str | None]) -> None:
            append_rows(
                *[(key, day and parse_utc(f"2024-{day}")) for key, day in rows] * 2
            )
            run_flows(flow)

        run_batch((1, "01-01"), (4, None))
        run_batch((1, "01-10"), (2, "03-01"), (4, None))
        run_batch((3, "01-02"), (1, "01-03"))
        run_batch((1, "03-02"))
        assert to_multiset(target.read().select("key")) == {
            (1,): 2,
            (2,): 1,
            (3,): 1,
            (4,): 1,
        }
        corrupt_files(Path(target.path).rglob("*.parquet"))
        run_batch((5, "03-13"))


@pytest.fixture
def sides(stream_table) -> tuple[JoinSide, JoinSide]:
    return JoinSide(stream_table("source")), JoinSide(stream_table("r"))


def test_join_reads_only_matching_bucket_for_late_row(frame, inbox, sides, target):
    inbox(KEY_VALUE_SCHEMA)
    _, append_right = inbox("key int, tag string", "r")
    left_table = sides[0].table
    flow = build_join_flow(*sides, ["key"], target)
    left_table.put_batch(
        frame(KEY_VALUE_SCHEMA, (1, 10), (2, 20), (1, 11)).coalesce(1),
        0,
        key_bucket(["key"]),
    )
    run_flows(flow)
    unrelated_files = (
        left_table.read().filter("key = 2").select("_metadata.file_path").collect()
    )
    corrupt_files(Path(path.removeprefix("file:")) for (path,) in unrelated_files)
    append_right((1, "late"))
    run_flows(flow)
    assert to_multiset(target.read()) == to_multiset([(1, 10, "late"), (1, 11, "late")])


def test_join_emits_each_pair_once_regardless_of_arrival_order(inbox, sides, target):
    (_, append_left), (_, append_right) = inbox(KEY_VALUE_SCHEMA), inbox(
        "key long, tag string", "r"
    )
    flow = build_join_flow(*sides, ["key"], target)
    append_left((1, 10), (1, 10), (None, 0))
    append_right((2, "early"), (None, "no key"))
    run_flows(flow)
    append_left((2, 20), (1, 11))
    append_right((1, "late"))
    fail_before_commit(flow)
    append_right((2, "later"))
    run_flows(flow)
    assert to_multiset(target.read()) == to_multiset(
        [
            (1, 10, "late"),
            (1, 10, "late"),
            (1, 11, "late"),
            (2, 20, "early"),
            (2, 20, "later"),
        ]
    )


def test_rule_metrics_are_idempotent_on_replay(inbox, target, stream_table):
    stream, append_rows = inbox(KEY_VALUE_SCHEMA)
    rules = {"has_key": F.col("key").isNotNull(), "positive": F.col("value") > 0}
    flow = build_expectations_flow(stream, rules, target, stream_table("metrics"))
    append_rows((1, 1), (None, 1), (2, None))
    fail_before_commit(flow)
    append_rows((3, -1))
    run_flows(flow)
    metrics_df = aggregate_rule_metrics(stream_table("metrics"), rules)
    assert to_multiset(metrics_df) == to_multiset(
        [("has_key", 3, 1), ("positive", 2, 2)]
    )
    assert to_multiset(target.read()) == {(1, 1): 1}


class TestTotals:
    def test_complete_totals_are_idempotent_on_replay(self, spark, inbox, target):
        stream, append_rows = inbox(KEY_VALUE_SCHEMA)
        flow = build_complete_totals_flow(
            stream.groupBy("key").agg(F.sum("value").alias("total")), target
        )
        append_rows((1, 10), (2, 5))
        run_flows(flow)
        assert to_multiset(spark.table(target.name)) == to_multiset([(1, 10), (2, 5)])
        append_rows((1, 7))
        fail_before_commit(flow)
        run_flows(flow)
        assert to_multiset(spark.table(target.name)) == to_multiset([(1, 17), (2, 5)])

    def test_incremental_totals_are_idempotent_on_replay_in_new_catalog(
        self, spark, inbox, target
    ):
        stream, append_rows = inbox(KEY_VALUE_SCHEMA)

        def build_flow():
            return build_incremental_totals_flow(
                stream, {"value": F.sum}, target, keep=F.col("value") != 0
            )

        append_rows((1, 10), (2, 5), (None, 1))
        run_flows(build_flow())
        append_rows((1, 7), (2, -5), (None, 1))
        fail_before_commit(build_flow())
        spark.sql(f"DROP TABLE {target.name}")
        run_flows(build_flow())
        assert to_multiset(target.read()) == to_multiset([(1, 17), (None, 2)])

    def test_totals_include_only_committed_changes_regardless_of_arrival_order(
        self, inbox, target
    ):
        changes, append_changes = inbox(f"version_no long, {KEY_VALUE_SCHEMA}")
        commits, append_commits = inbox("version_no long", "commits")
        is_nonzero = F.col("value") != 0
        flow = build_committed_totals_flow(
            changes, commits, {"value": F.sum}, target, is_nonzero
        )
        append_changes((0, 1, 1), (1, 1, 10), (2, 1, 100), (None, 1, 1000))
        append_commits((0,), (3,))
        run_flows(flow)
        assert to_multiset(target.read()) == {(1, 1): 1}
        append_commits((1,), (1,))
        fail_before_commit(flow)
        append_changes((3, 2, 5))
        run_flows(flow)
        assert to_multiset(target.read()) == to_multiset([(1, 11), (2, 5)])


def test_file_dedup_skips_only_exact_duplicates_even_after_replay(
    frame, landing, target
):
    india_csv = "Country,Citizens\nIndia,10"
    peru_csv = "Country,Citizens\nPeru,3"
    file_specs = (
        ("02", india_csv),
        ("01", india_csv),
        ("03", f"{india_csv}\n"),
        ("04", peru_csv),
        ("04", india_csv),
    )
    deliveries_df = frame(DELIVERIES, *files(*file_specs))
    flow = build_file_dedup_flow(str(landing), POPULATION, target)
    write_to_landing(deliveries_df.filter("file_id <= 10"), str(landing), verbatim=True)
    fail_before_commit(flow)
    write_to_landing(deliveries_df.filter("file_id > 10"), str(landing), verbatim=True)
    run_flows(flow)
    assert to_multiset(target.read()) == to_multiset(
        [(9, "India", 10), (10, "India", 10), (11, "Peru", 3)]
    )


def test_out_of_order_upsert_does_not_overwrite_newer_row(spark, inbox, target):
    stream, append_rows = inbox(KEY_VALUE_SCHEMA)
    table = KeyedTable(spark, target.path, stream.schema, "key", ["value"])
    flow = build_upsert_flow(target.name, stream, table, target.checkpoint)
    append_rows((1, 9), (None, 9))
    fail_before_commit(flow)
    append_rows((1, 8), (2, 8))
    run_flows(flow)
    assert to_multiset(table.read()) == to_multiset([(1, 9), (2, 8)])
    assert to_multiset(table.quarantined()) == {(None, 9): 1}
