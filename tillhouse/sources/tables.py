"""Append-only, versioned and keyed tables on plain Parquet, which has no native MERGE.

Each write goes to its own directory and becomes visible only after Spark adds the `_SUCCESS` marker.
An interrupted write therefore leaves the table unchanged, and retrying a completed write under the
same name is a no-op.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import (
    to_struct_type,
    conform_to_schema,
    create_empty_df,
    stack,
)
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.picks import SortOrder, first_per_key
from tillhouse.sources.files import Folder

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# (min, max) commits since the last snapshot: fewer than min never trigger compaction, and reaching max always does.
_COMMITS_PER_SNAPSHOT = (8, 512)


class AppendOnlyTable:
    """An append-only table that supports concurrent writers."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = to_struct_type(schema)

    def parts(self) -> list[str]:
        """Return the names of the completed parts, one per append."""
        return [marker.partition("/")[0] for marker in self.folder.find("*/_SUCCESS")]

    def append(self, df: DataFrame, part: str | None = None) -> None:
        """Append rows. Passing a `part` name makes the append idempotent."""
        target = self.folder / (part or uuid4().hex)
        if not (target / "_SUCCESS").exists():
            writer = conform_to_schema(df, self.schema).write.option(
                _SUCCESS_MARKER_OPTION, "true"
            )
            writer.mode("overwrite").parquet(target.path)

    def byte_count(self, parts: Sequence[str]) -> int:
        """Return the total size of the given parts in bytes."""
        return sum((self.folder / part).byte_count() for part in parts)

    def note(self, record: Mapping) -> None:
        """Append one record as JSON without a Spark job, so it works even when no executors are available."""
        (self.folder / "notes").put_text(
            f"{uuid4().hex}.json", json.dumps(record, default=str)
        )

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the rows of the given parts."""
        spark = self.folder.spark
        if not parts:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *((self.folder / part).path for part in parts)
        )

    def read(self) -> DataFrame:
        """Read all rows, including the JSON records written by `note`."""
        df = self.read_parts(self.parts())
        notes_dir = self.folder / "notes"
        if notes_dir.exists():
            return df.union(
                self.folder.spark.read.schema(self.schema).json(notes_dir.path)
            )
        return df


class VersionedTable:
    """A small table, such as one row per day, that is fully rewritten as a new version on each write."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self._versions = AppendOnlyTable(folder, schema)

    def versions(self) -> list[int]:
        """Return the completed version numbers in ascending order."""
        return sorted(map(int, self._versions.parts()))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one at or before version `as_of`."""
        versions = [
            str(version)
            for version in self.versions()
            if as_of is None or version <= as_of
        ]
        return self._versions.read_parts(versions[-1:])

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write the next version. Passing an explicit `version` makes the write idempotent."""
        self._versions.append(
            df,
            str(max(self.versions(), default=-1) + 1 if version is None else version),
        )


class MergeOnReadTable(ABC):
    """A table with one row per key, stored as numbered commits that are merged at read time.

    If `sorted_by` is set, rows are sorted by that column on write, so filters on it benefit from data skipping.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType | str,
        file_schema: StructType,
        sorted_by: str | None,
    ):
        self.key = list(key)
        self.sorted_by = sorted_by
        self.schema = to_struct_type(schema)
        self.columns = self.schema.fieldNames()
        self.values = [name for name in self.columns if name not in self.key]
        self._commits = AppendOnlyTable(folder / "commits", file_schema)
        self._snapshots = AppendOnlyTable(folder / "snapshots", file_schema)

    def commits(self) -> list[int]:
        """Return the completed commit IDs in ascending order."""
        return sorted(map(int, self._commits.parts()))

    def next_commit(self) -> int:
        """Return the ID that follows the last completed commit."""
        return max(self.commits(), default=-1) + 1

    def history(self, as_of: int | None = None) -> DataFrame:
        """Return the current rows plus those superseded since the last snapshot, without a shuffle."""
        return self._scan(*self._live_parts(as_of))

    def compact(self, *, force: bool = False) -> None:
        """Write a new snapshot once the commits since the previous snapshot are at least as large as it is.

        This bounds the rewrite cost by the cost of the commits themselves. Safe to run concurrently with a writer.
        """
        snapshots, commits = self._live_parts(None)
        min_commits, max_commits = _COMMITS_PER_SNAPSHOT
        oversized = len(commits) >= min_commits and self._commits.byte_count(
            commits
        ) >= self._snapshots.byte_count(snapshots)
        if commits and (force or oversized or len(commits) >= max_commits):
            snapshot_df = self._snapshot(int(commits[-1]))
            self._snapshots.append(
                (
                    snapshot_df.orderBy(self.sorted_by, *self.key)
                    if self.sorted_by
                    else snapshot_df
                ),
                commits[-1],
            )

    @abstractmethod
    def _snapshot(self, commit_id: int) -> DataFrame:
        """Return the merged result of all commits through `commit_id`, in the file schema."""

    def _commit(self, commit_id: int, df: DataFrame) -> None:
        self._commits.append(
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df,
            str(commit_id),
        )

    def _live_parts(self, as_of: int | None) -> tuple[list[str], list[str]]:
        """Return the latest snapshot, if any, and the commits after it, up to commit `as_of`."""
        commits = [
            commit_id
            for commit_id in self.commits()
            if as_of is None or commit_id <= as_of
        ]
        snapshots = sorted(set(map(int, self._snapshots.parts())) & set(commits))[-1:]
        return list(map(str, snapshots)), [
            str(commit_id)
            for commit_id in commits
            if commit_id > max(snapshots, default=-1)
        ]

    def _scan(self, snapshots: list[str], commits: list[str]) -> DataFrame:
        df = self._commits.read_parts(commits)
        return df.union(self._snapshots.read_parts(snapshots)) if snapshots else df

    def _difference(self, old: DataFrame, new: DataFrame) -> DataFrame:
        retractions_df = conform_to_schema(old, self.schema).withColumn(
            "_sign", F.lit(-1)
        )
        signed_df = retractions_df.union(
            conform_to_schema(new, self.schema).withColumn("_sign", F.lit(1))
        )
        return (
            signed_df.groupBy(*self.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )


class LatestRecordTable(MergeOnReadTable):
    """A table that keeps the first row per key according to `order`, typically the latest record.

    Writes do not depend on existing rows. Each commit appends its own latest records without reading
    the table, so it is idempotent and its cost is independent of table size.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType | str,
        order: SortOrder,
        sorted_by: str | None = None,
    ):
        super().__init__(folder, key, schema, to_struct_type(schema), sorted_by)
        self.order = order

    def append(self, commit_id: int, df: DataFrame) -> None:
        """Deduplicate `df` by key and commit it. The input may be in any order."""
        self._commit(commit_id, self._newest(df))

    def commit(self, commit_id: int) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._commits.read_parts([str(commit_id)])

    def read(
        self,
        as_of: int | None = None,
        *,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table at commit `as_of` (default: latest), optionally restricted to `keys`.

        `where` filters the scan. It must match every version of these keys' rows, or a stale row may be returned.
        """
        snapshots, commits = self._live_parts(as_of)
        df = self._scan(snapshots, commits)
        if where is not None:
            df = df.filter(where)
        if keys is not None:
            df = null_safe_semi_join(df, keys.select(*self.key))
        return self._newest(df) if len(snapshots) + len(commits) > 1 else df

    def changes(self, commit_id: int, where: Column | None = None) -> DataFrame:
        """Return a commit's changelog: superseded rows with `_sign` -1 and newly current rows with `_sign` +1."""
        previous_df = self.read(commit_id - 1, keys=self.commit(commit_id), where=where)
        return self._difference(
            previous_df, self._newest(previous_df.union(self.commit(commit_id)))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, self.order)

    def _snapshot(self, commit_id: int) -> DataFrame:
        return self.read(commit_id)


class ChangelogTable(MergeOnReadTable):
    """A table whose updates depend on its existing rows, such as running totals.

    Each commit stores only its changes: retracted rows with `_sign` -1 and added rows with
    `_sign` +1. The same changelog drives incremental updates of downstream aggregates.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType | str,
        *,
        sorted_by: str | None = None,
    ):
        changelog_schema = (
            StructType([*to_struct_type(schema)])
            .add("_commit", "long")
            .add("_sign", "integer")
        )
        super().__init__(folder, key, schema, changelog_schema, sorted_by)

    def changes(self, commit_id: int) -> DataFrame:
        """Return the rows that a commit retracted and added, with their `_sign`."""
        return self._commits.read_parts([str(commit_id)]).drop("_commit")

    def read(
        self,
        as_of: int | None = None,
        *,
        like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table at commit `as_of` (default: latest).

        `like` filters rows with a null-safe semi join, and `where` filters them with a predicate.
        Both are applied before any shuffle. This is safe on any column, because a
        retraction carries the same values as the row it retracts.
        """
        snapshots, commits = self._live_parts(as_of)
        df = self._scan(snapshots, commits)
        if where is not None:
            df = df.filter(where)
        if like is not None:
            df = null_safe_semi_join(df, like)
        if len(snapshots) + len(commits) > 1:
            df = first_per_key(df, self.key, [F.desc("_commit"), F.desc("_sign")])
        return df.filter("_sign > 0").drop("_commit", "_sign")

    def insert(self, commit_id: int, df: DataFrame) -> None:
        """Insert new keys and leave existing ones unchanged. `df` must have one row per key."""
        self.merge(commit_id, df, F.max_by(F.struct(*self.values), "_stored"))

    def upsert(
        self, commit_id: int, df: DataFrame, where: Column | None = None
    ) -> None:
        """Insert new keys and overwrite existing ones. `df` must have one row per key."""
        self.merge(commit_id, df, F.min_by(F.struct(*self.values), "_stored"), where)

    def replace(self, commit_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the existing rows `old` with `new`. Unchanged rows are not written."""
        self._commit(commit_id, self._difference(old, new))

    def merge_sums(
        self,
        commit_id: int,
        deltas_df: DataFrame,
        count_col: str,
        where: Column | None = None,
    ) -> None:
        """Add `deltas_df` to the stored totals. A key is deleted when its `count_col` reaches 0."""
        self.merge(
            commit_id,
            deltas_df,
            F.when(F.sum(count_col) != 0, F.struct(*map(F.sum, self.values))),
            where,
        )

    def merge(
        self,
        commit_id: int,
        df: DataFrame,
        merge_expr: Column,
        where: Column | None = None,
    ) -> None:
        """Merge incoming rows with the existing rows for the same keys.

        `merge_expr` aggregates a key's rows into a struct of the non-key columns, or null to delete the
        key. The existing row has `_stored` set to true. `where` filters the scan of existing rows.
        """
        incoming_df = conform_to_schema(df, self.schema)
        existing_df = self.read(
            commit_id - 1, like=incoming_df.select(*self.key), where=where
        )
        value_type = StructType([self.schema[name] for name in self.values])
        changed_df = (
            stack(
                existing_df.withColumn("_stored", F.lit(True)),
                incoming_df.withColumn("_stored", F.lit(False)),
            )
            .groupBy(*self.key)
            .agg(
                F.max(F.when(F.col("_stored"), F.struct(*self.values))).alias("old"),
                merge_expr.cast(value_type).alias("new"),
            )
            .filter(~F.col("old").eqNullSafe(F.col("new")))
        )
        row_images = F.explode(F.create_map(F.lit(-1), "old", F.lit(1), "new")).alias(
            "_sign", "row"
        )
        changelog_df = changed_df.select(*self.key, row_images).filter(
            F.col("row").isNotNull()
        )
        self._commit(commit_id, changelog_df.select(*self.key, "row.*", "_sign"))

    def _commit(self, commit_id: int, df: DataFrame) -> None:
        super()._commit(commit_id, df.withColumn("_commit", F.lit(commit_id)))

    def _snapshot(self, commit_id: int) -> DataFrame:
        return self.read(commit_id).withColumns(
            {"_commit": F.lit(commit_id), "_sign": F.lit(1)}
        )
