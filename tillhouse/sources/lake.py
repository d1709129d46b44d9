"""Data lake storage: the root folder for data layers, job state and results."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.clock import wall_clock
from tillhouse.session import get_shared_dir
from tillhouse.sources.files import Folder, VersionedRecord, ScratchFolder

# All lakes share one catalog entry per table name, so serialize updates from jobs in the same process.
_catalog_locks: defaultdict[str, Lock] = defaultdict(Lock)


class Lake:
    """A data lake with one folder per schema (bronze, silver, gold, ...) and one subfolder per table.

    If `path` is omitted, the lake is a new scratch folder in the session's shared folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            Folder(spark, path)
            if path
            else ScratchFolder(Folder(spark, get_shared_dir(spark)))
        )

    def folder(self, table: str) -> Folder:
        """Return the folder for a table named `schema.table`."""
        return self.root / table.replace(".", "/")

    def register(self, table: str) -> VersionedRecord:
        """Return a table's manifest, which holds its current `version` and any metadata added by the writer."""
        return VersionedRecord(self.folder(table) / "_current")

    def holds(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return bool(self.register(table).get())

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table, without the `_run_at` column."""
        version_folder = self.folder(table) / self.register(table).get()["version"]
        return self.spark.read.parquet(version_folder.path).drop("_run_at")

    def replace(
        self,
        table: str,
        rows: DataFrame,
        run_at: datetime | None = None,
        **metadata: object,
    ) -> DataFrame:
        """Overwrite a catalog table, adding a `_run_at` timestamp, and return the stored rows.

        Rows are written to a new version, which becomes current only after the write completes. A failed
        write therefore leaves the table intact, and readers of the previous version are unaffected.
        """
        version_folder = (
            self.folder(table) / f"v{wall_clock():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        output_df = rows.withColumn("_run_at", F.lit(run_at or wall_clock()))
        output_df.write.parquet(version_folder.path)
        with _catalog_locks[table]:
            self.register(table).put({"version": version_folder.name, **metadata})
            self._enter_in_catalog(table, version_folder, output_df.schema)
        return self.spark.read.schema(rows.schema).parquet(version_folder.path)

    def old_versions(self, table: str) -> list[Folder]:
        """List all of a table's versions except the current one, including uncommitted ones."""
        current_version = self.register(table).get().get("version")
        return [
            self.folder(table) / name
            for name in self.folder(table).find("v[0-9]*")
            if name != current_version
        ]

    def discard(self, folders: Iterable[Folder]) -> list[Folder]:
        """Delete obsolete folders if this process created the lake, and return any that were not deleted.

        Nothing is ever deleted from a lake opened with an explicit path; cleanup is left to its owner.
        """
        if not isinstance(self.root, ScratchFolder):
            return list(folders)
        for folder in folders:
            self.root.remove(folder)
        return []

    def _enter_in_catalog(
        self, table: str, version_folder: Folder, schema: StructType
    ) -> None:
        # Use fully qualified paths, since the catalog resolves relative ones against its warehouse directory.
        database = self.root / table.partition(".")[0]
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": database.name, "location": database.full_path()},
        )
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"the catalog's own {table} is in the way, and dropping it could delete its data"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})
        self.spark.catalog.createTable(
            table, version_folder.full_path(), "parquet", schema.toNullable()
        )

    def set_aside(self, source: str, rows: DataFrame, load_id: str) -> DataFrame:
        """Quarantine invalid rows and return them as stored. Writing the same load again overwrites it."""
        path = (self.root / f"quarantine/{source}/_load={load_id}").path
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def quarantined(self, source: str) -> DataFrame:
        """Read all quarantined rows for a source."""
        return self.spark.read.parquet((self.root / f"quarantine/{source}").path)
