"""Time travel and history queries backed by two ordinary tables: changes and commits."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.errors import UnknownVersionError, UnsafeRetentionError
from kerbline.functions.clock import TimestampLike, as_instant, timestamp_or_now
from kerbline.functions.columns import named, quoted, sum_or_zero
from kerbline.operators.joins import lookup_join
from kerbline.operators.weights import WEIGHT, expand_by_weight, negate_weights, net

VERSION = "version_no"
SAFE_RETENTION = timedelta(hours=168)


def require_safe_retention(retention: timedelta, allow_short: bool) -> None:
    """Reject a retention period that could expire a version a running job is still reading."""
    if retention < SAFE_RETENTION and not allow_short:
        raise UnsafeRetentionError(
            f"A retention of {retention} is below {SAFE_RETENTION}; pass allow_short to insist"
        )


@dataclass(frozen=True)
class History:
    """The row-level change history of a table.

    Attributes:
        changes: ``version_no``, ``weight`` and the table's data columns.
        commits: ``version_no``, ``committed_at`` and ``operation``, one row per completed write.

    Changes with no matching commit come from a failed write and are ignored. The number of copies
    of a row at a version is its cumulative weight up to that version, floored at 0.
    """

    changes: DataFrame
    commits: DataFrame

    @property
    def _data(self) -> list[str]:
        return [
            quoted(name)
            for name in self.changes.columns
            if name not in (VERSION, WEIGHT)
        ]

    def committed_changes(self) -> DataFrame:
        """Return the changes that belong to committed versions."""
        committed = self.changes.join(
            self.commits.select(VERSION), VERSION, "left_semi"
        )
        return committed.select(*map(quoted, self.changes.columns))

    def latest_version(self, until: TimestampLike | None = None) -> int | None:
        """Return the highest committed version, at or before ``until`` if given, or None."""
        commits = self.commits
        if until is not None:
            commits = commits.filter(F.col("committed_at") <= timestamp_or_now(until))
        latest = commits.select(VERSION).orderBy(F.desc(VERSION)).first()
        return latest[VERSION] if latest else None

    def version_at(self, timestamp: TimestampLike) -> int:
        """Return the version that was current at ``timestamp``, treating a date as midnight UTC."""
        version = self.latest_version(until=timestamp)
        if version is None:
            raise UnknownVersionError(
                f"The history has no version at {as_instant(timestamp)}"
            )
        return version

    def require(self, version: int) -> None:
        """Raise :class:`UnknownVersionError` unless ``version`` is committed and retained."""
        if self.commits.filter(F.col(VERSION) == version).isEmpty():
            raise UnknownVersionError(f"The history has no version {version}")

    def as_of(self, version: int) -> DataFrame:
        """Return a snapshot of the table at ``version``."""
        self.require(version)
        return expand_by_weight(self._net(F.col(VERSION) <= version))

    def undo_since(self, version: int) -> DataFrame:
        """Return the changes needed to roll the table back to ``version``."""
        self.require(version)
        return negate_weights(self._net(F.col(VERSION) > version))

    def diff(self, before: int, after: int) -> DataFrame:
        """Return rows whose ``copies_before`` and ``copies_after`` differ between two versions."""
        self.require(before)
        self.require(after)

        def count_at(version: int) -> Column:
            return F.greatest(
                F.sum(F.when(F.col(VERSION) <= version, F.col(WEIGHT))), F.lit(0)
            )

        changes = self.committed_changes().filter(F.col(VERSION) <= max(before, after))
        counts = changes.groupBy(*self._data).agg(
            count_at(before).alias("copies_before"),
            count_at(after).alias("copies_after"),
        )
        return counts.filter(F.col("copies_before") != F.col("copies_after"))

    def summary(self) -> DataFrame:
        """Return commits with ``change_rows``, ``rows_added`` and ``rows_removed``, as stored."""
        weight = F.col(WEIGHT)
        metrics = self.changes.groupBy(VERSION).agg(
            F.count("*").alias("change_rows"),
            F.sum(F.greatest(weight, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-weight, F.lit(0))).alias("rows_removed"),
        )
        return self.commits.join(metrics, VERSION, "left").fillna(0)

    def retention_base(
        self, now: TimestampLike, retention: timedelta = SAFE_RETENTION
    ) -> int | None:
        """Return the oldest version to keep: the one current when the retention period began."""
        return self.latest_version(until=as_instant(now) - retention)

    def expiring(
        self, now: TimestampLike, retention: timedelta = SAFE_RETENTION
    ) -> DataFrame:
        """Return the :meth:`summary` of the versions that would expire under ``retention``."""
        return self.summary().filter(
            F.col(VERSION) < F.lit(self.retention_base(now, retention))
        )

    def retained(
        self,
        now: TimestampLike,
        retention: timedelta = SAFE_RETENTION,
        *,
        allow_short: bool = False,
    ) -> "History":
        """Return a history with changes up to the retention base compacted into that version."""
        require_safe_retention(retention, allow_short)
        base = self.retention_base(now, retention)
        if base is None:
            return History(self.committed_changes(), self.commits)
        version = F.col(VERSION)
        compacted = self._net(version <= base).withColumn(
            VERSION, F.lit(base).cast("long")
        )
        recent_changes = self.committed_changes().filter(version > base)
        return History(
            recent_changes.unionByName(compacted), self.commits.filter(version >= base)
        )

    def lifetimes(self) -> DataFrame:
        """Return a validity interval for each contiguous range of versions in which a row exists.

        ``from_version`` and ``valid_from`` mark the inclusive start. ``to_version`` and
        ``valid_to`` mark the exclusive end, and are null while the row is still present.
        """
        is_present = F.col("_after") > 0
        transitions = self._balances().filter(is_present != (F.col("_before") > 0))
        intervals = transitions.withColumn(
            "to_version", F.lead(VERSION).over(self._timeline())
        )
        intervals = intervals.filter(is_present).withColumnRenamed(
            VERSION, "from_version"
        )
        intervals = intervals.select(*self._data, "from_version", "to_version")
        commit_times = self.commits.select(VERSION, "committed_at")
        intervals = lookup_join(
            intervals, commit_times.toDF("from_version", "valid_from"), ["from_version"]
        )
        return lookup_join(
            intervals, commit_times.toDF("to_version", "valid_to"), ["to_version"]
        )

    def totals_by_version(self, group_col: str, measures: Sequence[str]) -> DataFrame:
        """Return ``row_count`` and the sums of ``measures`` per version and non-empty group.

        Totals are computed incrementally, without rebuilding snapshots. Each change in a row's
        count becomes a delta to its group's totals, and the running totals are forward-filled
        until the group's next change.
        """
        count_delta = F.greatest("_after", F.lit(0)) - F.greatest("_before", F.lit(0))
        deltas = (
            self._balances()
            .groupBy(group_col, VERSION)
            .agg(
                F.sum(count_delta).alias("row_count"),
                *(
                    sum_or_zero(count_delta * named(name)).alias(name)
                    for name in measures
                ),
            )
        )
        # Version numbers can have gaps, so rank them from newest to oldest. This unpartitioned
        # window holds only one value per commit.
        version_rank = F.row_number().over(Window.orderBy(F.desc(VERSION)))
        ranked_versions = self.commits.select(VERSION, version_rank.alias("_age"))
        window = Window.partitionBy(group_col).orderBy(VERSION)
        metric_cols = ["row_count", *measures]
        totals = deltas.join(ranked_versions, VERSION).select(
            group_col,
            *(F.sum(name).over(window).alias(name) for name in metric_cols),
            F.sequence(F.lead("_age", default=0).over(window) + 1, "_age").alias(
                "_ages"
            ),
        )
        filled = totals.filter(F.col("row_count") > 0).withColumn(
            "_age", F.explode("_ages")
        )
        return filled.join(ranked_versions, "_age").select(
            VERSION, group_col, *metric_cols
        )

    def integrity(self) -> DataFrame:
        """Return per-version metrics for detecting failed or replayed writes.

        ``committed`` is false for orphaned changes. ``repeated_rows`` counts duplicate change
        rows. ``overdrawn_rows`` counts changed rows with a negative cumulative weight (more copies
        removed than were ever added); it is null for an uncommitted version.
        """
        occurrences = self.changes.groupBy(VERSION, WEIGHT, *self._data).agg(
            F.count("*").alias("_stored")
        )
        counts = occurrences.groupBy(VERSION).agg(
            F.sum("_stored").alias("change_rows"),
            F.sum(F.col("_stored") - 1).alias("repeated_rows"),
        )
        negative_weight_counts = (
            self._balances()
            .groupBy(VERSION)
            .agg(F.count_if(F.col("_after") < 0).alias("overdrawn_rows"))
        )
        committed = self.commits.select(VERSION, F.lit(True).alias("committed"))
        return (
            committed.join(negative_weight_counts, VERSION, "left")
            .fillna({"overdrawn_rows": 0})
            .join(counts, VERSION, "full")
            .fillna({"committed": False, "change_rows": 0, "repeated_rows": 0})
            .select(
                VERSION, "committed", "change_rows", "repeated_rows", "overdrawn_rows"
            )
        )

    def _net(self, version_filter: Column) -> DataFrame:
        return net(self.committed_changes().filter(version_filter).drop(VERSION))

    def _timeline(self) -> WindowSpec:
        return Window.partitionBy(*self._data).orderBy(VERSION)

    def _balances(self) -> DataFrame:
        """Return a row's cumulative weight ``_before`` and ``_after`` each version that changes it.

        Weights are pre-aggregated per version, so a window partition holds at most one entry per
        commit regardless of how many duplicates the row has.
        """
        per_version = self.committed_changes().groupBy(VERSION, *self._data)
        deltas = per_version.agg(F.sum(WEIGHT).alias(WEIGHT))
        cumulative = deltas.withColumn("_after", F.sum(WEIGHT).over(self._timeline()))
        return cumulative.withColumn("_before", F.col("_after") - F.col(WEIGHT))
