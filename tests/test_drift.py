import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from kerbline.errors import NewColumnsError, SchemaMismatchError
from kerbline.schemas import POPULATION
from kerbline.session import overriding
from kerbline.sources.csv import read_csv
from kerbline.sources.datasets import count_scan_partitions
from kerbline.sources.headed_csv import headed_csv
from kerbline.sources.landing import list_landed_files, with_headers
from kerbline.streaming.drift import (
    OnNewColumns,
    promote_rescued_columns,
    build_ingestion_flow,
    build_schema_tracking_flow,
)
from kerbline.streaming.flows import Schedule, run_flows
from kerbline.tables.schema_log import SchemaLog
from tests.comparing import to_multiset

# Synthetic test files; the last one is intentionally malformed.
BASELINE_CSV = "Country,Citizens\nIndia,10\n"
DRIFTED_CSV = "Citizens,COUNTRY,City\n3,Peru,Lima\n"
MALFORMED_CSV = "Country,Citizens\nChad,many\n"


@pytest.fixture
def arrive(landing):
    """Return a helper that lands files one second apart, with names in reverse arrival order."""

    def land_files(*texts: str) -> None:
        for text in texts:
            file_index = len(list(landing.iterdir()))
            path = landing / f"{99 - file_index}.csv"
            path.write_text(text)
            os.utime(path, (1_700_000_000 + file_index,) * 2)

    return land_files


@pytest.fixture
def schemas(spark, tmp_path) -> SchemaLog:
    return SchemaLog(
        spark, str(tmp_path / "schemas"), hints="Citizens BIGINT, area DOUBLE"
    )


@pytest.fixture
def table(stream_table):
    return stream_table("census")


@pytest.fixture
def ingest(landing, table, schemas):
    return lambda mode: run_flows(
        build_ingestion_flow(str(landing), table, schemas, mode)
    )


def test_add_mode_evolves_inferred_schema_across_runs(
    spark, arrive, ingest, table, schemas
):
    arrive(BASELINE_CSV)
    ingest(OnNewColumns.ADD)
    arrive(DRIFTED_CSV, MALFORMED_CSV, "Area,a.b,\n1.5,x,y\n")
    ingest(OnNewColumns.ADD)
    assert ingest(OnNewColumns.ADD) == []

    df = spark.table(table.name)
    assert df.schema == StructType.fromDDL(
        "country string, citizens bigint, city string, area double, `a.b` string, `` string"
    )
    assert to_multiset(df) == to_multiset(
        [
            ("India", 10, None, None, None, None),
            ("Peru", 3, "Lima", None, None, None),
            ("Chad", None, None, None, None, None),
            (None, None, None, 1.5, "x", "y"),
        ]
    )
    added_columns = dict(schemas.read().select("version_no", "added_columns").collect())
    assert added_columns == {0: None, 1: ["city"], 2: ["area", "a.b", ""]}


def test_fail_mode_blocks_ingestion_until_new_columns_are_rescued(
    arrive, ingest, table, schemas
):
    schemas.start_with(POPULATION)
    arrive(BASELINE_CSV, DRIFTED_CSV, MALFORMED_CSV)
    for _ in range(2):
        with pytest.raises(NewColumnsError) as exc_info:
            ingest(OnNewColumns.FAIL)
        assert exc_info.value.file_path.endswith(
            "/98.csv"
        ) and exc_info.value.columns == ["city"]
        assert to_multiset(table.read()) == {("India", 10): 1}
    assert schemas.read().count() == 1

    ingest(OnNewColumns.RESCUE)
    assert to_multiset(table.read()) == to_multiset(
        [
            ("India", 10, None),
            ("Peru", 3, '{"City":"Lima"}'),
            ("Chad", None, '{"Citizens":"many"}'),
        ]
    )


def test_small_files_are_packed_into_partitions(
    spark, arrive, ingest, table, schemas, monkeypatch
):
    partition_counts = []

    def with_headers_spy(files_df):
        partition_counts.append(count_scan_partitions(files_df))
        return with_headers(files_df)

    monkeypatch.setattr("kerbline.sources.headed_csv.with_headers", with_headers_spy)
    schemas.start_with(POPULATION)
    arrive(*[BASELINE_CSV] * 60, DRIFTED_CSV, BASELINE_CSV)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        with pytest.raises(NewColumnsError):
            ingest(OnNewColumns.FAIL)
    parallelism = spark.sparkContext.defaultParallelism
    assert partition_counts == [parallelism]
    assert len(list(Path(table.path).rglob("*.parquet"))) <= parallelism
    assert to_multiset(table.read()) == {("India", 10): 60}


def test_irregular_files_in_one_partition_use_own_headers(
    spark, arrive, ingest, table, schemas
):
    schemas.start_with(POPULATION)
    # Synthetic edge cases: empty and blank files, and missing, duplicate and extra fields.
    irregular_csvs = [
        "",
        "\n \n",
        "Country\n",
        "CITIZENS,country\n,\n5\n",
        "Country,country\nCuba,x,y\n",
    ]
    arrive(
        BASELINE_CSV,
        *irregular_csvs,
        BASELINE_CSV,
        MALFORMED_CSV,
        "Country,City\n",
        BASELINE_CSV,
    )
    with overriding(spark, {"spark.sql.files.minPartitionNum": "1"}):
        with pytest.raises(NewColumnsError) as exc_info:
            ingest(OnNewColumns.FAIL)
    assert exc_info.value.file_path.endswith("/91.csv") and exc_info.value.columns == [
        "city"
    ]
    assert to_multiset(table.read()) == to_multiset(
        [
            ("India", 10),
            ("India", 10),
            (None, None),
            (None, 5),
            ("Cuba", None),
            ("Chad", None),
        ]
    )


def test_stored_schema_is_reused_instead_of_reinferred(landing, arrive, schemas):
    arrive("a,b,c,d,e\n1,3000000000,1,x,\n2,1,0.5,1\n")
    initial_schema = schemas.start_by_inference(str(landing))
    assert (
        initial_schema.simpleString()
        == "struct<a:int,b:bigint,c:double,d:string,e:string>"
    )
    arrive("a\ntext\n")
    assert schemas.start_by_inference(str(landing)) == initial_schema


def test_schema_hint_can_widen_existing_column_type(
    spark, tmp_path, landing, arrive, table
):
    def ingest_with_hints(hints: str) -> None:
        run_flows(
            build_ingestion_flow(
                str(landing), table, SchemaLog(spark, str(tmp_path / "log"), hints)
            )
        )

    arrive(BASELINE_CSV)
    ingest_with_hints("")
    arrive("Country,Citizens\nEarth,8000000000\n")
    with pytest.raises(SchemaMismatchError, match="citizens"):
        ingest_with_hints("Citizens STRING")
    ingest_with_hints("Citizens LONG")
    assert to_multiset(table.read()) == to_multiset(
        [("India", 10), ("Earth", 8_000_000_000)]
    )


def test_flow_rejects_missing_schema_and_rate_limited_fail_mode(
    landing, table, schemas
):
    with pytest.raises(ValueError, match="no file to infer"):
        build_ingestion_flow(str(landing), table, schemas)
    with pytest.raises(ValueError, match="whole backlog"):
        build_ingestion_flow(
            str(landing), table, schemas, OnNewColumns.FAIL, Schedule.drain(1)
        )


def test_all_splits_of_a_file_use_the_same_header(spark, landing, arrive):
    arrive(
        "\n" * 3000 + "b,a\n" + "".join(f"{-n},{n}\n" for n in range(2000)),
        "a,b\n7,7\n",
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with headed_csv(list_landed_files(spark, str(landing))) as reader:
            rows = to_multiset(reader.read(StructType.fromDDL("a int, b int")))
    assert rows == to_multiset([(7, 7), *((n, -n) for n in range(2000))])


def test_common_and_rare_headers_parse_identically(spark, landing, arrive, monkeypatch):
    # Synthetic edge case: special characters, duplicate and empty column names, and ragged rows.
    irregular_csv = 'Country,"é ""x"",\\",country,\nCuba,1,2,3,4\n,\nChad\n'
    arrive(
        BASELINE_CSV,
        irregular_csv,
        "",
        irregular_csv,
        DRIFTED_CSV,
        MALFORMED_CSV,
        "citizens\n7\n",
        irregular_csv,
    )
    schema = StructType.fromDDL("country string, citizens bigint")

    def read_all() -> tuple:
        with headed_csv(list_landed_files(spark, str(landing))) as reader:
            pre_drift_df = reader.read(schema, before=reader.first_arrivals()["city"])
            return (
                to_multiset(pre_drift_df),
                to_multiset(reader.read(schema, rescue_to="lost")),
                reader.infer_schema(),
            )

    rare_header_results = read_all()
    monkeypatch.setattr("kerbline.sources.headed_csv._MIN_FILES_PER_COMMON_HEADER", 2)
    assert read_all() == rare_header_results
    assert rare_header_results[0] == to_multiset(
        [("India", 10), *[("Cuba", None), (None, None), ("Chad", None)] * 2]
    )


def test_csv_readers_agree_on_blank_lines_and_special_file_names(spark, landing):
    (landing / "a [1] {é}*%20.csv").write_text(
        "\ufeff\t\n \nCountry,Citizens\n\t\n,\n\tx,1"
    )
    with headed_csv(list_landed_files(spark, str(landing))) as reader:
        by_header = to_multiset(reader.read(POPULATION))
    by_position = to_multiset(read_csv(spark, str(landing), POPULATION))
    assert by_header == by_position == to_multiset([(None, None), ("\tx", 1)])


def test_schema_tracking_reads_only_new_files(landing, arrive, schemas, table):
    schemas.start_with(POPULATION)
    flow = build_schema_tracking_flow(
        table.name, str(landing), schemas, table.checkpoint
    )
    arrive(BASELINE_CSV)
    run_flows(flow)
    (landing / "99.csv").write_text("Unseen\n")
    arrive(DRIFTED_CSV)
    run_flows(flow)
    assert schemas.start_with(POPULATION).names == ["country", "citizens", "city"]


def test_promoting_rescued_columns_moves_values_idempotently(
    arrive, ingest, table, schemas
):
    schemas.start_with(POPULATION)
    arrive("Country,YEAR,Note\nPeru,2020,é\nChad,soon,\nCuba,1999,\n")
    ingest(OnNewColumns.RESCUE)
    for _ in range(2):
        promote_rescued_columns(table, schemas, StructType.fromDDL("Year INT"))
    arrive("Year,City\n2001,Lima\n")
    ingest(OnNewColumns.ADD)
    assert schemas.read().count() == 3
    assert to_multiset(
        table.read().select("country", "year", "_rescued_data", "city")
    ) == to_multiset(
        [
            ("Peru", 2020, '{"Note":"é"}', None),
            ("Chad", None, '{"YEAR":"soon"}', None),
            ("Cuba", 1999, None, None),
            (None, 2001, None, "Lima"),
        ]
    )
