"""Bronze layer: raw input stored as Parquet under `<source>/year=YYYY/month=MM/day=DD/_load=<name>`."""

from collections import defaultdict
from collections.abc import Collection
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.clock import wall_clock
from tillhouse.operators.frames import create_empty_df
from tillhouse.sources.files import ALL_FILES_OPTIONS, Folder, VersionedRecord
from tillhouse.sources.lake import Lake

_PARTITION_PATH_FORMAT = "year=%Y/month=%m/day=%d"
_PARTITION_COLUMN_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
_PARTITION_GLOB = "year=[0-9]*/month=[0-9]*/day=[0-9]*"
_WHOLE_DAY, _COMPACTED = "day", "compacted-"


def partition_date() -> Column:
    """Build the partition date from the year, month and day columns returned by `Bronze.read`."""
    return F.make_date(*_PARTITION_COLUMN_FORMATS)


class Bronze:
    """Reads, writes and maintains a lake's bronze sources. Every row is tagged with `_source` and `_ingested_at`.

    Each source created by this class has a manifest that holds the retention cutoff (`first_kept`)
    and, for each `compacted` load, the loads it replaced, by date. Reads follow the manifest, so
    expiration and compaction take effect atomically, regardless of when the obsolete files are deleted.
    """

    def __init__(self, lake: Lake):
        self.lake = lake

    def folder(
        self, source: str, day: date | None = None, load_id: str | None = None
    ) -> Folder:
        """Return the folder for a source, one of its date partitions, or a load within that partition."""
        folder = self.lake.root / f"bronze/{source}"
        folder = folder / day.strftime(_PARTITION_PATH_FORMAT) if day else folder
        return folder / f"_load={load_id}" if load_id else folder

    def create(self, source: str) -> None:
        """Initialize a source and its manifest, unless its folder already exists."""
        if not self.folder(source).exists():
            self._record(source).put({"compacted": {}})

    def sources(self) -> list[str]:
        """List the sources created by this class. Other folders in the bronze layer are never touched."""
        return [
            marker.partition("/")[0]
            for marker in (self.lake.root / "bronze").find("*/_current")
        ]

    def loads(self, source: str) -> dict[date, list[str]]:
        """Return the active load IDs by date, excluding expired, replaced and uncommitted loads."""
        manifest = self._record(source).get()
        loads_by_day = defaultdict(list)
        replaced = _get_compacted_loads(manifest)
        for day, load_id in self._stored_loads(source):
            uncommitted = load_id.startswith(
                _COMPACTED
            ) and load_id not in manifest.get("compacted", {})
            if (
                str(day) >= manifest.get("first_kept", "")
                and f"{day}/{load_id}" not in replaced
                and not uncommitted
            ):
                loads_by_day[day].append(load_id)
        return dict(loads_by_day)

    def days(self, source: str) -> list[date]:
        """List the dates for which a source has rows."""
        return list(self.loads(source))

    def day_of(self, source: str, load_id: str) -> date | None:
        """Return a stored load's partition date, or None. A retry must reuse it, regardless of its own run date."""
        return next((day for day, _ in self._stored_loads(source, load_id)), None)

    def write(
        self, source: str, df: DataFrame, run_date: date, load_id: str | None = None
    ) -> DataFrame:
        """Write a load to its run date's partition and return the stored rows.

        The load ID identifies the input, so a rerun overwrites that load without affecting others in
        the partition. Without an ID, the load is the daily snapshot. An empty DataFrame writes no files.
        """
        load_id = load_id or _WHOLE_DAY
        self.spread(
            source,
            df.withColumn("_run_date", F.lit(run_date.isoformat())),
            F.lit(run_date),
            load_id,
        )
        return self._scan(self.folder(source, run_date, load_id), df.schema)

    def spread(
        self, source: str, df: DataFrame, date_col: Column, load_id: str
    ) -> None:
        """Write a load partitioned by `date_col`. Writing the same load again overwrites it."""
        writer = self._writer(
            source, _with_ingestion_metadata(source, df, date_col), load_id
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder(source).path
        )

    def append(self, source: str, df: DataFrame, date_col: Column) -> int:
        """Append rows spanning multiple dates as a new load and return the number of rows written.

        Rows are rebalanced by date first; otherwise every task would write a small file to every
        date partition. Spark splits any date that is too large for one task.
        """
        rebalanced_df = _with_ingestion_metadata(source, df, date_col).hint(
            "rebalance", *_PARTITION_COLUMN_FORMATS
        )
        load_id = f"added-{uuid4().hex}"
        self._writer(source, rebalanced_df, load_id).mode("append").parquet(
            self.folder(source).path
        )
        return (
            self._scan(self.folder(source), "_load string")
            .filter(F.col("_load") == load_id)
            .count()
        )

    def read(
        self, source: str, schema: StructType, run_date: date | None = None
    ) -> DataFrame:
        """Read `schema` plus the metadata columns for one run date, or for all dates with year, month and day added."""
        output_schema = (
            StructType([*schema]).add("_source", "string").add("_run_date", "string")
        )
        for partition_col in () if run_date else _PARTITION_COLUMN_FORMATS:
            output_schema = output_schema.add(partition_col, "integer")
        df = self._scan(
            self.folder(source, run_date),
            StructType([*output_schema]).add("_load", "string"),
        )

        manifest = self._record(source).get()
        day = F.lit(run_date) if run_date else partition_date()
        load_id = F.col("_load")
        is_committed = ~load_id.startswith(_COMPACTED) | load_id.isin(
            list(manifest.get("compacted", {}))
        )
        is_active = is_committed & ~F.concat_ws("/", day, load_id).isin(
            list(_get_compacted_loads(manifest))
        )
        is_retained = (
            day >= date.fromisoformat(manifest["first_kept"])
            if "first_kept" in manifest
            else F.lit(True)
        )
        return df.filter(is_retained & (load_id.isNull() | is_active)).select(
            *output_schema.fieldNames()
        )

    def stream(self, source: str, schema: StructType) -> DataFrame:
        """Stream a source's rows as new files arrive. Rows from overwritten or compacted loads are emitted again."""
        self.create(source)
        options = {
            "recursiveFileLookup": "true",
            "ignoreMissingFiles": "true",
            **ALL_FILES_OPTIONS,
        }
        return (
            self.lake.spark.readStream.schema(schema)
            .options(**options)
            .parquet(self.folder(source).path)
        )

    def expire(self, source: str, cutoff_date: date) -> None:
        """Mark partitions before `cutoff_date` as expired. The cutoff never moves backward."""
        manifest = self._record(source).get()
        if str(cutoff_date) > manifest.get("first_kept", ""):
            self._record(source).put(manifest | {"first_kept": cutoff_date})

    def compact(self, source: str, excluded_dates: Collection[date] = ()) -> None:
        """Merge each date's loads into one, rows unchanged, and mark the originals as replaced. Skips snapshots."""
        loads_by_day = {
            day: sorted(set(load_ids) - {_WHOLE_DAY})
            for day, load_ids in self.loads(source).items()
        }
        to_compact = {
            day: ids
            for day, ids in loads_by_day.items()
            if len(ids) > 1 and day not in excluded_dates
        }
        if not to_compact:
            return
        root = self.folder(source).path
        new_load_id = _COMPACTED + uuid4().hex
        paths = (
            self.folder(source, day, load_id).path
            for day, load_ids in to_compact.items()
            for load_id in load_ids
        )
        df = self.lake.spark.read.options(basePath=root, mergeSchema="true").parquet(
            *paths
        )
        self._writer(
            source, df.hint("rebalance", *_PARTITION_COLUMN_FORMATS), new_load_id
        ).mode("append").parquet(root)
        manifest = self._record(source).get()
        replaced = {str(day): load_ids for day, load_ids in to_compact.items()}
        self._record(source).put(
            manifest | {"compacted": manifest["compacted"] | {new_load_id: replaced}}
        )

    def retired(self, source: str) -> list[Folder]:
        """List the folders that are still stored but no longer read: whole date partitions or individual loads."""
        active = self.loads(source)
        stale = [
            (day, load_id)
            for day, load_id in self._stored_loads(source)
            if load_id not in active.get(day, [])
        ]
        stale_partitions = dict.fromkeys(
            (day, load_id if day in active else None) for day, load_id in stale
        )
        return [self.folder(source, day, load_id) for day, load_id in stale_partitions]

    def _record(self, source: str) -> VersionedRecord:
        return self.lake.register(f"bronze.{source}")

    def _stored_loads(
        self, source: str, load_pattern: str = "*"
    ) -> list[tuple[date, str]]:
        matches = (
            path.split("/_load=")
            for path in self.folder(source).find(
                f"{_PARTITION_GLOB}/_load={load_pattern}"
            )
        )
        return [
            (datetime.strptime(day, _PARTITION_PATH_FORMAT).date(), load_id)
            for day, load_id in matches
        ]

    def _scan(self, folder: Folder, schema: StructType | str) -> DataFrame:
        spark = self.lake.spark
        return (
            spark.read.schema(schema).parquet(folder.path)
            if folder.exists()
            else create_empty_df(spark, schema)
        )

    def _writer(self, source: str, df: DataFrame, load_id: str) -> DataFrameWriter:
        self.create(source)
        writer = df.withColumn("_load", F.lit(load_id)).write
        return writer.option("compression", "snappy").partitionBy(
            *_PARTITION_COLUMN_FORMATS, "_load"
        )


def _with_ingestion_metadata(source: str, df: DataFrame, date_col: Column) -> DataFrame:
    partition_cols = {
        name: F.date_format(date_col, pattern)
        for name, pattern in _PARTITION_COLUMN_FORMATS.items()
    }
    return df.withColumns(
        {
            "_ingested_at": F.lit(wall_clock()),
            "_source": F.lit(source),
            **partition_cols,
        }
    )


def _get_compacted_loads(manifest: dict) -> set[str]:
    compactions = manifest.get("compacted", {}).values()
    return {
        f"{day}/{load_id}"
        for by_day in compactions
        for day, load_ids in by_day.items()
        for load_id in load_ids
    }
