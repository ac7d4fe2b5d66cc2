import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbline.plans import joined_refresh
from kerbline.plans.environment import LAYERS, Environment, Locations
from kerbline.plans.layered_load import (
    LayeredLoad,
    count_rows_per_layer,
    progress_report,
)
from kerbline.plans.quarantine import quarantine_traffic
from kerbline.queries import layers
from kerbline.schemas import BRONZE_TRAFFIC
from kerbline.streaming.flows import Schedule, run_flows
from kerbline.tables.folders import append_files
from tests.comparing import to_multiset
from tests.failures import fail_before_commit, interrupt_next_batch
from tests.odd_data import NAN, count, parse_utc


def write_landing_file(
    environment: Environment, feed: str, file_name: str, *records: str
) -> None:
    """Write a CSV file to the feed's landing directory to simulate an upstream delivery."""
    Path(environment.landing(feed), file_name).write_text(
        "\n".join(["header", *records])
    )


def get_layer_row_counts(environment: Environment) -> dict[str, list[int]]:
    counts = {
        (feed, layer): row_count
        for feed, layer, row_count in count_rows_per_layer(environment).collect()
    }
    return {
        feed: [counts[feed, layer] for layer in LAYERS] for feed in ("traffic", "roads")
    }


def test_load_stays_incremental_after_catalog_tables_are_dropped(spark, environment):
    write_landing_file(environment, "traffic", "a.csv", "1,10,N,2023", "1,10,N,2023")
    write_landing_file(environment, "roads", "a.csv", "1,1,TA")
    LayeredLoad(environment).run()
    assert get_layer_row_counts(environment) == {
        "traffic": [2, 1, 1],
        "roads": [1, 1, 1],
    }

    for layer in LAYERS:
        for feed in ("traffic", "roads"):
            spark.sql(f"DROP TABLE {environment.feed_table(layer, feed).name}")
    assert LayeredLoad(environment).run(["gold"]) == []

    write_landing_file(environment, "traffic", "b.csv", "1,10,N,2023")
    write_landing_file(environment, "roads", "b.csv", "1,1,TA")
    progress = LayeredLoad(environment).run()
    assert get_layer_row_counts(environment) == {
        "traffic": [3, 2, 2],
        "roads": [2, 1, 1],
    }
    assert [
        batch.input_rows for batch in progress if "traffic" in batch.stream_name
    ] == [1, 1, 1]
    gold_df = environment.feed_table("gold", "traffic").read()
    chronological_df = gold_df.filter(
        "extract_time < transformed_time AND transformed_time < load_time"
    )
    assert chronological_df.count() == 2


def test_deduplicates_across_micro_batches_in_one_run(environment):
    for file_name in ("a.csv", "b.csv"):
        write_landing_file(
            environment, "traffic", file_name, "1,10,N,2023", f"2,10,{file_name}"
        )
    load = LayeredLoad(environment, "2024-03-05", Schedule.drain(max_files_per_batch=1))
    assert len(load.run(["bronze", "silver"], ["traffic"])) == 4
    silver_df = environment.feed_table("silver", "traffic").read()
    assert to_multiset(silver_df.select("record_id")) == {(1,): 1, (2,): 2}


def test_silver_deduplicates_on_values_before_null_filling(frame, environment):
    def append_to_bronze(*link_lengths):
        df = frame(BRONZE_TRAFFIC, *(count(link_length_km=km) for km in link_lengths))
        append_files(df, environment.feed_table("bronze", "traffic").path)

    flow = LayeredLoad(environment).flow("silver", "traffic")
    silver_table = environment.feed_table("silver", "traffic")
    append_to_bronze(None, NAN)
    run_flows(flow)
    append_to_bronze(None, NAN, 0.0, -0.0)
    fail_before_commit(flow)
    run_flows(flow)
    assert to_multiset(silver_table.read().select("link_length_km")) == {(0.0,): 3}

    metadata = pq.read_metadata(
        max(Path(silver_table.path).rglob("*.parquet"), key=os.path.getsize)
    )
    statistics = metadata.row_group(0).column(len(BRONZE_TRAFFIC) - 1).statistics
    assert statistics.max == parse_utc(
        "2021-06-03T02:00"
    ), "other loads could not skip this file"


def test_incremental_load_skips_existing_silver_files(environment):
    write_landing_file(environment, "traffic", "a.csv", "1")
    LayeredLoad(environment).run(feeds=["traffic"])
    # Intentionally corrupt these files so the load fails if it opens them.
    for file in Path(environment.feed_table("silver", "traffic").path).rglob(
        "*.parquet"
    ):
        file.write_bytes(b"damaged")
    write_landing_file(environment, "traffic", "b.csv", "1")
    LayeredLoad(environment).run(feeds=["traffic"])
    assert environment.feed_table("gold", "traffic").read().count() == 2


def test_batch_progress_is_recorded_when_downstream_layer_fails(environment):
    class FailingGoldLoad(LayeredLoad):
        def gold_traffic_rows(self, silver_df):
            return silver_df.filter(
                F.raise_error("failure made up for the test").isNull()
            )

    write_landing_file(environment, "traffic", "a.csv", "1", "1")
    with pytest.raises(StreamingQueryException):
        FailingGoldLoad(environment).run(feeds=["traffic"])
    progress_df = progress_report(environment).filter("started_at <= now()")
    assert to_multiset(
        progress_df.select("stream_name", "batch_id", "input_rows")
    ) == to_multiset([("raw_traffic", 0, 2), ("silver_traffic", 0, 2)])


def test_uncommitted_files_from_interrupted_batch_are_ignored(environment):
    write_landing_file(environment, "traffic", "a.csv", "1", "2")
    flow = LayeredLoad(environment).flow("bronze", "traffic")
    assert interrupt_next_batch(flow)
    run_flows(flow)
    bronze_table = environment.feed_table("bronze", "traffic")
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(bronze_table.path).glob("*.parquet")
        )
        == 4
    )
    assert bronze_table.read().count() == 2
    assert not interrupt_next_batch(flow)
    (silver_batch,) = LayeredLoad(environment).run(["silver"], ["traffic"])
    assert silver_batch.input_rows == 2


def test_refresh_joins_late_arriving_roads_to_existing_traffic(environment):
    write_landing_file(
        environment, "traffic", "a.csv", "1,,,2023,,,,,,,4", "2,,,,,,,,,,4"
    )
    assert joined_refresh.refresh(environment).read().isEmpty()
    write_landing_file(
        environment, "roads", "a.csv", "7,4,PM,1,North", "8,4,PM,2,South", "9,4,PM,3,"
    )
    for _ in range(2):
        joined_df = joined_refresh.refresh(environment).read()
        assert to_multiset(joined_df.select("record_id", "road_id")) == to_multiset(
            [(1, 7), (1, 8)]
        )
    report_df = joined_refresh.quality_report(environment).drop("rule_name")
    assert to_multiset(report_df) == to_multiset([("traffic", 1, 1), ("roads", 2, 1)])


def test_valid_and_quarantined_rows_reconcile_with_input(spark, environment, odd_data):
    bronze_df = spark.read.parquet(f"{odd_data}/traffic_counts.parquet")
    valid, quarantined = quarantine_traffic(environment, bronze_df)
    assert to_multiset(valid.read()) + to_multiset(
        quarantined.read().select(*bronze_df.columns)
    ) == to_multiset(bronze_df)


def test_environment_name_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="plain catalog name"):
        Environment(spark, "dev; DROP", Locations.under(str(tmp_path))).set_up()


def test_progress_report_tracks_row_counts_across_all_six_streams(spark, small_data):
    report_df = layers.stream_progress_report(spark, small_data)
    input_rows = dict(report_df.groupBy("stream_name").sum("input_rows").collect())
    assert (
        input_rows["raw_traffic"]
        == input_rows["silver_traffic"]
        > input_rows["gold_traffic"]
        > 0
    )
    assert (
        input_rows["raw_roads"]
        == input_rows["silver_roads"]
        > input_rows["gold_roads"]
        > 0
    )
    assert report_df.agg(F.max("state_rows")).first()[0] == input_rows["gold_roads"]
    assert (
        report_df.filter("duration_ms > 0 AND rows_per_second >= 0").count()
        == report_df.count()
    )


def test_silver_record_range_is_sorted_by_record_id(spark, odd_data):
    rows = (
        layers.silver_record_range(spark, odd_data, "-7", "1")
        .select("record_id")
        .collect()
    )
    assert [record_id for (record_id,) in rows] == [-7, 0, 0, 0, 1, 1, 1]
