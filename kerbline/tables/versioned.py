"""A versioned table, stored as the plain Parquet tables that ``History`` queries.

    changes/version_no=N    weighted rows added and removed by version N
    snapshots/version_no=N  all rows at version N, after compaction, expiry or schema replacement
    quarantine/version-N    rows rejected while writing version N
    commits                 the commit log, with one row per completed write

Each write stores its changes before committing, so a failed write is never visible to readers.
Updates, deletes and merges store only the affected rows. There is no locking, so a table supports
only one writer at a time.
"""

import json
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from kerbline.errors import UnknownVersionError
from kerbline.functions.clock import Clock, TimestampLike, utc_now
from kerbline.functions.columns import quoted
from kerbline.operators.conforming import (
    conform_to_schema,
    merge_schemas,
    strip_length_limits,
)
from kerbline.operators.edits import Assignments, merging, update_where
from kerbline.operators.history import (
    SAFE_RETENTION,
    VERSION,
    History,
    require_safe_retention,
)
from kerbline.operators.joins import lookup_join, measured
from kerbline.operators.quality import fail_on_overlong_text, validate_insert
from kerbline.operators.weights import (
    WEIGHT,
    expand_by_weight,
    negate_weights,
    net,
    expand_changes_sql,
    weighted,
)
from kerbline.schemas import COMMITS, build_schema
from kerbline.session import use_batched_listing
from kerbline.sources.datasets import from_records, read_parquet_folders
from kerbline.storage import OwnedFolders, make_folder, glob_paths, qualify_path
from kerbline.tables.catalog import (
    validate_identifier,
    publish_view,
    get_view_location,
    register_view_part,
)
from kerbline.tables.compaction import TARGET_FILE_BYTES, write_compacted
from kerbline.tables.folders import GenerationStore, append_files

_COMMIT_LOG_SCHEMA = build_schema(
    *COMMITS,
    schema_json=StringType(),
    table_name=StringType(),
    snapshot=StringType(),
    replaces_schema=BooleanType(),
    quarantine=StringType(),
)


class _Snapshot(NamedTuple):
    version: int
    folder: str


class _VersionState(NamedTuple):
    """A version number with its schema, table name and base snapshot."""

    version: int
    schema: StructType
    name: str | None
    start: _Snapshot | None = None

    @property
    def is_snapshot(self) -> bool:
        return self.start is not None and self.start.version == self.version

    @property
    def stored_schema(self) -> StructType:
        return StructType(
            [*strip_length_limits(self.schema), StructField(WEIGHT, LongType())]
        )

    @property
    def next(self) -> Self:
        return self._replace(version=self.version + 1)


class VersionedTable:
    """A Parquet table with a commit log and time travel.

    Initialize it with :meth:`declare`, :meth:`create`, :meth:`adopt` or :meth:`import_history`.
    A table with a ``name`` is also published as a catalog view, refreshed on every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: Clock = utc_now,
        *,
        name: str | None = None,
    ):
        self._spark = spark
        self._path = qualify_path(spark, path)
        self._clock = clock
        self._name = name and validate_identifier(name)
        self._commit_lists = GenerationStore(spark, f"{path}/commits")
        self._own = OwnedFolders(spark)
        if name and spark.catalog.tableExists(name) and not self._is_called(name):
            raise FileExistsError(f"{name} is the name of another table")
        if name and self._commit_lists.complete():
            self._publish(self._locate())

    @classmethod
    def named(cls, spark: SparkSession, name: str, clock: Clock = utc_now) -> Self:
        """Open the table registered in the catalog as ``name``."""
        path = get_view_location(spark, name)
        if path is None:
            raise UnknownVersionError(f"{name} is not a versioned table")
        return cls(spark, path, clock, name=name)

    def declare(self, schema: StructType) -> Self:
        """Create an empty version 0 whose types and string lengths are enforced on later writes."""
        empty_df = from_records(self._spark, [], strip_length_limits(schema))
        self._record(self._start(schema), "CREATE TABLE", weighted(empty_df))
        return self

    def create(self, df: DataFrame) -> Self:
        """Write ``df``, which may be empty, as version 0."""
        self._record(self._start(df.schema), "CREATE TABLE", weighted(df))
        return self

    def adopt(self, folder: str) -> Self:
        """Register an existing Parquet folder as version 0 without copying or modifying files."""
        state = self._start(self._spark.read.parquet(folder).schema)
        make_folder(self._spark, f"{self._path}/changes")
        self._commit(
            state._replace(start=_Snapshot(0, qualify_path(self._spark, folder))),
            "ADOPT",
        )
        return self

    def import_history(self, history: History) -> Self:
        """Initialize the table with a copy of the committed versions in ``history``."""
        schema = history.changes.drop(VERSION, WEIGHT).schema
        self._start(schema)
        history.committed_changes().write.partitionBy(VERSION).parquet(
            f"{self._path}/changes"
        )
        commits = history.commits.withColumns(
            {
                "schema_json": F.lit(schema.json()),
                "table_name": F.lit(self._name).cast("string"),
            }
        )
        self._commit_lists.write(
            conform_to_schema(commits, _COMMIT_LOG_SCHEMA).write, "import"
        )
        if self._name:
            self._publish(self._locate())
        return self

    def commits(self) -> DataFrame:
        """Return ``version_no``, ``committed_at`` and ``operation`` for each readable version."""
        return self._commits().select(*COMMITS.names)

    def history(self) -> History:
        """Return the retained history since the schema was last replaced.

        The oldest version appears as an insert of all rows in the table at that version.
        """
        last_replace = F.max(
            F.when(F.col("replaces_schema"), F.struct(VERSION, "snapshot"))
        )
        head = self._position(
            self._commits(), F.coalesce(last_replace, _oldest_snapshot_expr())
        )
        commits = self.commits()
        if head.start:
            commits = commits.filter(F.col(VERSION) >= head.start.version)
        return History(self._changes(head), commits)

    def read(
        self, version: int | None = None, *, at: TimestampLike | None = None
    ) -> DataFrame:
        """Read the current table, or time travel to ``version`` or the timestamp ``at``."""
        if at is not None:
            if version is not None:
                raise ValueError("Give a version or a time, not both")
            version = self._all_versions().version_at(at)
        state = self._locate(version)
        changes = self._changes(state).drop(VERSION)
        return expand_by_weight(changes if state.is_snapshot else net(changes))

    def quarantined(self, version: int) -> DataFrame:
        """Return the rows quarantined by the insert or merge that created ``version``."""
        commit = (
            self._commits()
            .filter(F.col(VERSION) == version)
            .select("quarantine")
            .first()
        )
        if not (commit and commit.quarantine):
            raise UnknownVersionError(
                f"{self._path} has no quarantine for version {version}"
            )
        return self._spark.read.parquet(commit.quarantine)

    def change_feed(self, first_version: int = 0) -> DataFrame:
        """Return each changed row's net ``weight`` per version, starting at ``first_version``."""
        return net(self.history().changes.filter(F.col(VERSION) >= first_version))

    def append(self, df: DataFrame, *, merge_schema: bool = False) -> int:
        """Append rows and, like all writes, return the new version number.

        With ``merge_schema``, new columns in ``df`` are added to the schema from this version on.
        """
        next_state = self._locate().next
        if merge_schema:
            next_state = next_state._replace(
                schema=merge_schemas(next_state.schema, df.schema)
            )
            _reject_reserved_columns(next_state.schema)
        return self._record(
            next_state, "INSERT", weighted(conform_to_schema(df, next_state.schema))
        )

    def insert(self, df: DataFrame) -> int:
        """Insert rows, matching columns by position and casting to the declared types.

        Rows with an overlong string or a value that cannot be cast are quarantined with their
        rejection reasons; see :meth:`quarantined`.
        """
        next_state = self._locate().next
        validated = validate_insert(df, next_state.schema)
        return self._record(
            next_state, "INSERT", weighted(validated.accepted), validated.set_aside
        )

    def overwrite(self, df: DataFrame, *, replace_schema: bool = False) -> int:
        """Replace all rows; those already in the table are not recorded as changes.

        ``df`` must conform to the schema unless ``replace_schema`` is set. In that case, earlier
        versions stay readable with their original schema and :meth:`history` restarts.
        """
        head = self._locate()
        if replace_schema:
            return self._start_anew(head, "REPLACE TABLE", df.schema, weighted(df))
        new_df = weighted(conform_to_schema(df, head.schema))
        return self._record(
            head.next,
            "WRITE",
            _compute_changes(self._changes(head).drop(VERSION), new_df),
        )

    def update(self, condition: Column, assignments: Assignments) -> int:
        """Apply ``assignments`` to the rows matching ``condition``."""
        head = self._locate()
        old_df = self._present(self._changes(head).filter(condition))
        new_df = update_where(old_df, F.lit(True), assignments)
        return self._record(head.next, "UPDATE", _compute_changes(old_df, new_df))

    def delete(self, condition: Column) -> int:
        """Delete the rows matching ``condition``."""
        head = self._locate()
        deleted_df = self._present(self._changes(head).filter(condition))
        return self._record(head.next, "DELETE", negate_weights(deleted_df))

    def merge(self, source: DataFrame, key: str, *, strict: bool = True) -> int:
        """Upsert ``source`` into the table, matching on ``key``.

        If multiple source rows match one target row, the merge fails before writing anything.
        With ``strict=False`` they are quarantined instead; see :meth:`quarantined`.
        """
        head = self._locate()
        source = conform_to_schema(source, head.schema)
        keys = source.select(key).distinct()
        matched_df = self._present(
            lookup_join(self._changes(head), keys, [key], how="left_semi")
        )
        with measured(matched_df) as old_df, merging(
            expand_by_weight(old_df), source, key
        ) as merged:
            if strict:
                merged.refuse_conflicts(key)
            changes = _compute_changes(old_df, weighted(merged.rows))
            return self._record(
                head.next, "MERGE", changes, None if strict else merged.conflicts
            )

    def restore(self, version: int) -> int:
        """Restore the table to ``version`` by committing a new version, preserving earlier ones.

        If the schema has since been replaced, the earlier schema is restored too.
        """
        head = self._locate()
        target = self._locate(version)
        history = self.history()
        if history.commits.filter(F.col(VERSION) == version).isEmpty():
            snapshot_df = net(self._changes(target).drop(VERSION))
            return self._start_anew(
                head, "RESTORE", target.schema, snapshot_df, TARGET_FILE_BYTES
            )
        return self._record(head.next, "RESTORE", history.undo_since(version))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact the current rows into a few large files, the base snapshot for later reads."""
        head = self._locate()
        snapshot_df = net(self._changes(head).drop(VERSION))
        return self._record_snapshot(
            head.next, "OPTIMIZE", snapshot_df, target_file_bytes
        )

    def expiring(self, retention: timedelta = SAFE_RETENTION) -> DataFrame:
        """Return the versions that :meth:`expire` would remove, as a dry run."""
        return self._all_versions().expiring(self._clock(), retention)

    def expire(
        self, retention: timedelta = SAFE_RETENTION, *, allow_short: bool = False
    ) -> list[str]:
        """Expire the versions already superseded at the start of the retention period.

        Only folders written by this instance are deleted. Expired folders from earlier runs are
        returned instead; the table no longer reads them, so they are safe to delete externally.
        """
        require_safe_retention(retention, allow_short)
        history = self._all_versions()
        base_version = history.retention_base(self._clock(), retention)
        if base_version is None:
            return []
        if not history.commits.filter(F.col(VERSION) < base_version).isEmpty():
            self._begin_history_at(base_version)
        snapshot = self._locate(base_version).start

        def is_retained(folder: str) -> bool:
            version = int(folder.rpartition("=")[2])
            return (
                snapshot is None
                or version > snapshot.version
                or folder == snapshot.folder
            )

        self._own.remove_all_but(*filter(is_retained, self._version_folders()))
        return [folder for folder in self._version_folders() if not is_retained(folder)]

    def _begin_history_at(self, version: int) -> None:
        state = self._locate(version)
        retained = self._commits().filter(F.col(VERSION) >= version)
        if not state.is_snapshot:
            snapshot_df = net(self._changes(state).drop(VERSION))
            folder = self._write_snapshot(
                version, snapshot_df, TARGET_FILE_BYTES
            ).folder
            retained = update_where(
                retained, F.col(VERSION) == version, {"snapshot": folder}
            )
        self._commit_lists.write(retained.write, "expire")
        self._publish(self._locate())

    def _start(self, schema: StructType) -> _VersionState:
        _reject_reserved_columns(schema)
        if self._commit_lists.complete():
            raise FileExistsError(f"{self._path} already holds a versioned table")
        return _VersionState(0, schema, self._name)

    def _start_anew(
        self,
        head: _VersionState,
        operation: str,
        schema: StructType,
        df: DataFrame,
        file_bytes: int | None = None,
    ) -> int:
        _reject_reserved_columns(schema)
        next_state = head.next._replace(schema=schema)
        return self._record_snapshot(
            next_state, operation, df, file_bytes, replaces_schema=True
        )

    def _all_versions(self) -> History:
        """Return all retained versions with weights only, since their schemas may differ."""
        head = self._position(self._commits(), _oldest_snapshot_expr())
        return History(
            self._changes(head._replace(schema=StructType())), self.commits()
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self._path}/{kind}/{VERSION}={version}"

    def _version_folders(self) -> list[str]:
        return glob_paths(self._spark, f"{self._path}/*/{VERSION}=*")

    def _commits(self) -> DataFrame:
        return read_parquet_folders(
            self._spark, self._commit_lists.complete()[-1:], _COMMIT_LOG_SCHEMA
        )

    def _locate(self, version: int | None = None) -> _VersionState:
        commits = self._commits()
        if version is not None:
            commits = commits.filter(F.col(VERSION) <= version)
        snapshots = F.when(F.col("snapshot").isNotNull(), F.struct(VERSION, "snapshot"))
        return self._position(commits, F.max(snapshots), version)

    def _position(
        self, commits: DataFrame, snapshot_expr: Column, version: int | None = None
    ) -> _VersionState:
        latest_expr = F.max(F.struct(VERSION, "schema_json", "table_name"))
        latest, snapshot = commits.agg(latest_expr, snapshot_expr).first()
        if latest is None or version not in (None, latest[VERSION]):
            missing = "versions" if version is None else f"version {version}"
            raise UnknownVersionError(f"{self._path} has no {missing}")
        schema = StructType.fromJson(json.loads(latest.schema_json))
        name = self._name or latest.table_name
        return _VersionState(
            latest[VERSION], schema, name, _Snapshot(*snapshot) if snapshot else None
        )

    def _changes(self, state: _VersionState) -> DataFrame:
        """Return the committed changes up to ``state``, starting with its base snapshot, if any."""
        weighted_schema = state.stored_schema
        versioned_schema = StructType(
            [*weighted_schema, StructField(VERSION, LongType())]
        )
        with use_batched_listing(self._spark):
            stored_df = self._spark.read.schema(versioned_schema).parquet(
                f"{self._path}/changes"
            )
        # Writes overwrite their version's folder, so orphan files only exist past the last commit.
        changes = stored_df.filter(F.col(VERSION) <= state.version)
        if state.start is None:
            return changes
        version, folder = state.start
        # An adopted folder has no weight column, so each row defaults to a weight of 1.
        snapshot_df = (
            self._spark.read.schema(weighted_schema).parquet(folder).fillna({WEIGHT: 1})
        )
        base_df = snapshot_df.withColumn(VERSION, F.lit(version).cast("long"))
        return changes.filter(F.col(VERSION) > version).unionByName(base_df)

    @staticmethod
    def _present(changes: DataFrame) -> DataFrame:
        return net(changes.drop(VERSION)).filter(F.col(WEIGHT) > 0)

    def _record(
        self,
        state: _VersionState,
        operation: str,
        changes: DataFrame,
        rejected_df: DataFrame | None = None,
    ) -> int:
        quarantine_path = None
        if rejected_df is not None:
            quarantine_path = f"{self._path}/quarantine/version-{state.version}"
            rejected_df.write.mode("overwrite").parquet(quarantine_path)
        self._write_changes(state.version, fail_on_overlong_text(changes, state.schema))
        return self._commit(state, operation, quarantine=quarantine_path)

    def _record_snapshot(
        self,
        state: _VersionState,
        operation: str,
        df: DataFrame,
        file_bytes: int | None,
        **metadata: object,
    ) -> int:
        snapshot = self._write_snapshot(state.version, df, file_bytes)
        self._write_changes(
            state.version, from_records(self._spark, [], state.stored_schema)
        )
        return self._commit(state._replace(start=snapshot), operation, **metadata)

    def _write_changes(self, version: int, changes: DataFrame) -> None:
        folder = self._folder("changes", version)
        changes.write.mode("overwrite").parquet(folder)
        self._own.add(folder)

    def _write_snapshot(
        self, version: int, df: DataFrame, file_bytes: int | None
    ) -> _Snapshot:
        """Write a snapshot in files of about ``file_bytes``, or one file per task if it is None."""
        folder = self._folder("snapshots", version)
        if file_bytes is None:
            df.write.mode("overwrite").parquet(folder)
        else:
            write_compacted(df, folder, file_bytes)
        self._own.add(folder)
        return _Snapshot(version, folder)

    def _commit(self, state: _VersionState, operation: str, **metadata: object) -> int:
        commit = {
            VERSION: state.version,
            "committed_at": self._clock(),
            "operation": operation,
            "schema_json": state.schema.json(),
            "table_name": state.name,
            "snapshot": state.start.folder if state.is_snapshot else None,
            **metadata,
        }
        append_files(
            from_records(self._spark, [commit], _COMMIT_LOG_SCHEMA),
            self._commit_lists.latest(),
        )
        self._publish(state)
        return state.version

    def _is_called(self, name: str | None) -> bool:
        exists = name is not None and self._spark.catalog.tableExists(name)
        return exists and get_view_location(self._spark, name) == self._path

    def _publish(self, head: _VersionState) -> None:
        """Point the catalog view, if any, at the files that :meth:`_changes` reads for ``head``."""
        if not (self._name or self._is_called(head.name)):
            return

        def build_select_sql(folder: str) -> str:
            relation = register_view_part(
                self._spark, head.name, folder, head.stored_schema
            )
            columns = ", ".join(map(quoted, head.schema.names))
            return (
                f"SELECT {columns}, coalesce({WEIGHT}, 1) AS {WEIGHT} FROM {relation}"
            )

        version_sql = (
            "bigint(regexp_extract(_metadata.file_path, '=(-?[0-9]+)/[^/]*$'))"
        )
        changes_sql = f"{build_select_sql(f'{self._path}/changes')} WHERE {version_sql} <= {head.version}"
        if head.start:
            changes_sql += f" AND {version_sql} > {head.start.version}"
            changes_sql += f" UNION ALL {build_select_sql(head.start.folder)}"
        query = expand_changes_sql(
            changes_sql, head.schema.names, self._spark.sparkContext.defaultParallelism
        )
        with use_batched_listing(self._spark):
            publish_view(self._spark, head.name, query, self._path)


def _compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return net(new_df.unionByName(negate_weights(old_df)))


def _oldest_snapshot_expr() -> Column:
    """Build an aggregate for the oldest commit's version and snapshot; null without a snapshot."""
    oldest = F.min(F.struct(VERSION, "snapshot"))
    return F.when(oldest["snapshot"].isNotNull(), oldest)


def _reject_reserved_columns(schema: StructType) -> None:
    if {name.lower() for name in schema.names} & {VERSION, WEIGHT}:
        raise ValueError(f"The column names {VERSION} and {WEIGHT} are reserved")
