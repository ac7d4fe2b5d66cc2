from pathlib import Path

import pytest

from kerbline.cli import main
from kerbline.tables.versioned import VersionedTable
from tests.comparing import to_multiset


@pytest.fixture
def located(spark, name, tmp_path) -> list[str]:
    return [
        "--env",
        name,
        "--root",
        str(tmp_path),
        "--gold",
        str(tmp_path / "elsewhere"),
    ]


def test_load_reads_from_landing_path_printed_by_setup(
    spark, located, name, tmp_path, capsys
):
    assert main(["setup", *located]) == 0
    traffic_dir = capsys.readouterr().out.splitlines()[0].split()[-1]
    Path(traffic_dir, "a.csv").write_text("header\n1,10,N,2023\n")
    assert main(["load", *located, "--feeds", "traffic", "--clock", "2024-03-05"]) == 0
    assert f"{name}_gold.gold_traffic: batch 0 read 1 rows" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "elsewhere" / name / "gold_traffic")).count()
        == 1
    )


def test_ingest_in_fail_mode_exits_nonzero_on_new_columns(
    located, name, tmp_path, capsys, caplog
):
    landing_dir = tmp_path / "landing" / name / "raw_census"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.csv").write_text("Country,Citizens\nIndia,10\n")
    assert main(["ingest", "census", *located, "--hints", "citizens BIGINT"]) == 0
    assert "country STRING,citizens BIGINT" in capsys.readouterr().out
    (landing_dir / "b.csv").write_text("City\nLima\n")
    assert main(["ingest", "census", *located, "--new-columns", "fail"]) == 1
    assert "b.csv; new columns: city" in caplog.text


def test_admit_promotes_rescued_column(spark, located, name, tmp_path):
    landing_dir = tmp_path / "landing" / name / "raw_census"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.csv").write_text("Country\nIndia\n")
    assert main(["ingest", "census", *located, "--new-columns", "rescue"]) == 0
    (landing_dir / "b.csv").write_text("Country,City\nPeru,Lima\n")
    assert main(["admit", "census", "city STRING", *located]) == 0
    census_df = spark.table(f"{name}_bronze.raw_census")
    assert to_multiset(census_df) == to_multiset(
        [("India", None, None), ("Peru", "Lima", None)]
    )


def test_maintenance_commands_succeed_on_empty_layers(located, name, tmp_path, capsys):
    assert main(["withdraw", "1", "2", *located]) == 0
    assert main(["rebuild", *located, "--ignore", "extract_time"]) == 0
    assert (
        main(["optimize", *located]) == main(["leftovers", str(tmp_path / "none")]) == 0
    )
    assert f"{name}_gold.gold_roads: Footprint(files=0" in capsys.readouterr().out


def test_versioned_table_maintenance_commands(spark, frame, tmp_path, capsys):
    path = str(tmp_path)
    table = VersionedTable(spark, path).create(frame("key int", (1,)))
    table.append(frame("key int", (2,)))
    assert main(["restore", path, "0"]) == main(["compact", path]) == 0
    assert main(["expire", path, "--hours", "0"]) == 1
    assert (
        main(["expire", path, "--hours", "0", "--allow-short"])
        == main(["history", path])
        == 0
    )
    output = capsys.readouterr().out
    assert "OPTIMIZE" in output and "INSERT" not in output
    assert to_multiset(table.read()) == {(1,): 1}


def test_lists_and_runs_query(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "table_history: Each committed version" in capsys.readouterr().out
    assert (
        main(["query", "table_history", small_data, "--output", str(tmp_path / "out")])
        == 0
    )
    assert "rows_added" in spark.read.parquet(str(tmp_path / "out")).columns
