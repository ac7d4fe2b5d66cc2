"""Queries on versioned tables and their change history."""

import functools
import logging
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.errors import UnknownVersionError, UnsafeRetentionError
from kerbline.functions.clock import TimestampLike
from kerbline.functions.columns import sum_or_zero
from kerbline.operators.edits import latest_per_key
from kerbline.operators.history import SAFE_RETENTION, VERSION, History
from kerbline.operators.weights import WEIGHT
from kerbline.queries.replay import split_by_conditions, refused
from kerbline.schemas import EMPLOYMENT
from kerbline.sources.datasets import read_dataset
from kerbline.tables.folders import rewrite_folder
from kerbline.tables.versioned import VersionedTable
from kerbline.workspace import Workspace

logger = logging.getLogger(__name__)

_CHANGE_COLUMNS = (VERSION, WEIGHT, *EMPLOYMENT.names)


def employment_time_travel_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to, update and restore a table, then return totals per version."""
    table = _create_versioned_table(spark).create(
        read_dataset(spark, data_dir, "employment")
    )
    append_version = table.append(_read_updates(spark, data_dir))
    before_update = datetime.now(UTC)
    update_version = table.update(
        F.col("industry") == "Networking", {"education_level": "PhD"}
    )
    restored_version = table.restore(append_version)
    _log_versions("History", table.history().commits)
    snapshots = {
        0: table.read(0),
        append_version: table.read(at=before_update),
        update_version: table.read(update_version),
        restored_version: table.read(),
    }
    grouped = _union_snapshots(snapshots).groupBy(
        VERSION, "industry", "education_level"
    )
    return grouped.agg(
        F.count("*").alias("row_count"), sum_or_zero("employed").alias("employed")
    )


def employment_retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modify a table, expire all earlier versions and return the current rows."""
    workspace = Workspace(spark)
    view = workspace.name("employment")
    read_dataset(spark, data_dir, "employment").createTempView(view)
    table = VersionedTable(spark, workspace.path("table"))
    table.create(spark.sql(f"SELECT * FROM {view}"))
    spark.catalog.dropTempView(view)
    table.append(_read_updates(spark, data_dir))
    update_version = table.update(
        F.col("industry") == "Networking", {"education_level": "Phd"}
    )
    table.delete(F.col("education_level") == "Phd")

    _log_versions("Would discard", table.expiring(timedelta(0)))
    with refused(UnsafeRetentionError):
        table.expire(timedelta(hours=5))
    table.expire(timedelta(0), allow_short=True)
    with refused(UnknownVersionError):
        table.read(update_version)
    return table.read()


def employment_rename_adopt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename a column in a Parquet directory, then register it in place as version 0 of a table."""
    workspace = Workspace(spark)
    path = workspace.path("employment")
    table_name = workspace.name("employment")
    employment = read_dataset(spark, data_dir, "employment")
    employment.write.parquet(path)
    with refused(AnalysisException):
        employment.write.parquet(path)
    rewrite_folder(spark, path, lambda df: df.withColumnRenamed("line_number", "lno"))
    VersionedTable(spark, workspace.path("history"), name=table_name).adopt(path)
    return spark.table(table_name)


def employment_compaction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table from small writes and return its post-delete and post-compaction snapshots."""
    employment = read_dataset(spark, data_dir, "employment")
    line_number = F.col("line_number")
    rank = F.col("dense_rank")
    table = _create_versioned_table(spark).create(employment.filter(F.lit(False)))
    for batch in split_by_conditions(employment, rank <= 3, rank <= 10):
        table.append(batch)
    delete_version = table.delete(line_number == 101)
    table.update(line_number == 102, {"line_number": 99})
    compaction_version = table.compact()
    return _union_snapshots(
        {
            version: table.read(version)
            for version in (delete_version, compaction_version)
        }
    )


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for an append, a filtered overwrite and an update."""
    is_high_school = F.col("education_level") == "High School"
    table = _create_versioned_table(spark).create(
        read_dataset(spark, data_dir, "employment")
    )
    append_version = table.append(_read_updates(spark, data_dir))
    table.overwrite(table.read().filter(is_high_school))
    table.update(is_high_school, {"education_level": "School"})
    return table.change_feed(append_version).select(*_CHANGE_COLUMNS)


def employment_versioned_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest update per line number into a versioned table and return the change feed."""
    table = _create_versioned_table(spark).create(
        read_dataset(spark, data_dir, "employment")
    )
    updates = read_dataset(spark, data_dir, "employment_updates").dropna(
        subset=["line_number"]
    )
    latest_updates = latest_per_key(
        updates, ["line_number"], ["changed_at", "update_id"]
    )
    merge_version = table.merge(latest_updates.select(*EMPLOYMENT.names), "line_number")
    return table.change_feed(merge_version).select(*_CHANGE_COLUMNS)


def as_of_version(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return the employment snapshot at a committed version (the fifth by default)."""
    history = _read_history(spark, data_dir)
    return history.as_of(_get_nth_version(history, 5) if version is None else version)


def as_of_timestamp(
    spark: SparkSession, data_dir: str, timestamp: TimestampLike = "2023-12-08 05:06:44"
) -> DataFrame:
    """Return the employment snapshot at a timestamp, or no rows if it precedes the first commit."""
    history = _read_history(spark, data_dir)
    try:
        version = history.version_at(timestamp)
    except UnknownVersionError as error:
        logger.error("%s", error)
        return history.changes.drop(WEIGHT).filter(F.lit(False))
    return _union_snapshots({version: history.as_of(version)})


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each committed version with its time, its operation and the rows it added and removed."""
    return _read_history(spark, data_dir).summary().drop("change_rows")


def restore_version(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return the changes from restoring a history copy to a version (the second by default)."""
    history = _read_history(spark, data_dir)
    table = _create_versioned_table(spark).import_history(history)
    restored_version = table.restore(
        _get_nth_version(history, 2) if version is None else version
    )
    return (
        table.history()
        .changes.filter(F.col(VERSION) == restored_version)
        .select(*_CHANGE_COLUMNS)
    )


def retention_preview(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = SAFE_RETENTION,
    now: TimestampLike | None = None,
) -> DataFrame:
    """List the versions that would expire as of ``now`` (the last commit time by default)."""
    history = _read_history(spark, data_dir)
    return history.expiring(now or _get_last_commit_time(history), retention).drop(
        "operation"
    )


def retention_apply(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = SAFE_RETENTION,
    allow_short: bool = False,
) -> DataFrame:
    """Squash changes older than the retention period into one version and return the change log."""
    history = _read_history(spark, data_dir)
    retained = history.retained(
        _get_last_commit_time(history), retention, allow_short=allow_short
    )
    if retained.commits.isEmpty():
        return retained.changes.select(*_CHANGE_COLUMNS)
    return (
        _create_versioned_table(spark)
        .import_history(retained)
        .history()
        .changes.select(*_CHANGE_COLUMNS)
    )


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose occurrence count differs between the fifth and latest versions."""
    history = _read_history(spark, data_dir)
    return history.diff(_get_nth_version(history, 5), history.latest_version())


def row_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's validity intervals as versions and timestamps."""
    return _read_history(spark, data_dir).lifetimes()


def industry_totals_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-industry totals at every version, to trace which commit changed a total."""
    history = _read_history(spark, data_dir)
    return history.totals_by_version("industry", ["employed", "unemployed"])


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each version for a missing commit, duplicate change rows and deletes of absent rows."""
    return _read_history(spark, data_dir).integrity()


def _create_versioned_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, Workspace(spark).path("table"))


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "employment_updates").select(*EMPLOYMENT.names)


def _read_history(spark: SparkSession, data_dir: str) -> History:
    return History(
        read_dataset(spark, data_dir, "employment_changes"),
        read_dataset(spark, data_dir, "employment_commits"),
    )


def _get_nth_version(history: History, n: int) -> int:
    """Return the nth version (1-based), or the latest if there are fewer than ``n``."""
    return history.commits.orderBy(VERSION).limit(n).agg(F.max(VERSION)).first()[0]


def _get_last_commit_time(history: History) -> datetime:
    (micros,) = history.commits.agg(F.unix_micros(F.max("committed_at"))).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)


def _union_snapshots(snapshots: dict[int, DataFrame]) -> DataFrame:
    versioned_dfs = (
        df.select(F.lit(version).cast("long").alias(VERSION), "*")
        for version, df in snapshots.items()
    )
    return functools.reduce(DataFrame.unionByName, versioned_dfs)


def _log_versions(title: str, commits: DataFrame) -> None:
    version_operations = sorted(commits.select(VERSION, "operation").collect())
    logger.info("%s: %s", title, dict(version_operations))
