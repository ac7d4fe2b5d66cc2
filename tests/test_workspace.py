import re
from types import SimpleNamespace

import pytest

from kerbline.queries import files, layers, table_writes
from kerbline.storage import glob_paths
from kerbline.workspace import get_scratch_folder, temporary_workspaces


@pytest.mark.parametrize(
    ("master", "setting", "expected"),
    [
        ("yarn", "hdfs:/shared/", "hdfs:/shared$"),
        ("local[2]", None, "file:"),
        ("yarn", None, None),
    ],
)
def test_local_scratch_folder_requires_local_session(master, setting, expected):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": setting},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    if expected:
        assert re.match(expected, get_scratch_folder(session))
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_scratch_folder(session)


def test_temporary_workspaces_clean_up_only_their_own_resources(
    spark, odd_data, workspace
):
    def list_catalog_entries() -> list:
        return [spark.sql(f"SHOW {kind}").collect() for kind in ("TABLES", "DATABASES")]

    existing_df = workspace.materialize(spark.range(3))
    entries_before = list_catalog_entries()
    with temporary_workspaces():
        queries = (
            layers.layer_setup,
            files.log_json_scan,
            table_writes.employment_csv_to_table,
        )
        written_paths = [
            path for query in queries for path in query(spark, odd_data).inputFiles()
        ]
    assert written_paths and not any(glob_paths(spark, path) for path in written_paths)
    assert list_catalog_entries() == entries_before
    assert existing_df.count() == 3
