"""Base class for streaming jobs.

An event-time watermark would drop late-arriving rows, and these jobs must not lose data. State that late
rows may update is therefore kept in persistent tables rather than on the executors. Each micro-batch writes
one commit per table under its batch ID. After a restart, Spark retries the incomplete batch and
existing commits are skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.picks import SortOrder
from tillhouse.session import cached
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import MergeOnReadTable, ChangelogTable, LatestRecordTable


class StreamJob(ABC):
    """A stream consumer whose checkpoint and tables are stored under `streams/<name>` in the lake."""

    # Input fields required by `prepare`, such as "props.quantity". None means all fields.
    reads: tuple[str, ...] | None = None
    # In "update" mode, `prepare` may aggregate, and each batch then contains the groups that changed.
    output_mode = "append"

    def __init__(self, lake: Lake, name: str):
        self.spark = lake.spark
        self.lake = lake
        self.name = name
        self.folder = lake.root / f"streams/{name}"
        self._tables: list[MergeOnReadTable] = []

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse the input stream and select the data the job needs."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current persisted result."""

    def table(
        self, name: str, key: Sequence[str], schema: str, sorted_by: str | None = None
    ) -> ChangelogTable:
        """Create a changelog table owned by this job and register it for compaction."""
        self._tables.append(
            table := ChangelogTable(
                self.folder / name, key, schema, sorted_by=sorted_by
            )
        )
        return table

    def newest_rows(
        self,
        name: str,
        key: Sequence[str],
        schema: str,
        order: SortOrder,
        sorted_by: str | None = None,
    ) -> LatestRecordTable:
        """Create a latest-record table owned by this job and register it for compaction."""
        self._tables.append(
            table := LatestRecordTable(
                self.folder / name, key, schema, order, sorted_by
            )
        )
        return table

    def compact(self) -> None:
        """Compact tables as needed. Batches never do this, so schedule it separately for long-running streams."""
        for table in self._tables:
            table.compact()

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query from its checkpoint. `trigger` is passed to Spark, e.g. processingTime="1 minute"."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # AQE is disabled in a stateful stream's session. The union rebinds the batch to the job's session.
                self.process(
                    create_empty_df(self.spark, batch_df.schema).union(batch_df),
                    batch_id,
                )

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop and compact."""
        self.start(stream_df, availableNow=True).awaitTermination()
        self.compact()
