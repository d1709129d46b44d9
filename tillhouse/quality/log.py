"""Append-only log of contract violations and data quality test results."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.clock import wall_clock
from tillhouse.operators.frames import create_empty_df, stack
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import QUALITY_RESULT, to_ddl
from tillhouse.sources.tables import AppendOnlyTable

# Use bigint because the row counts of tested tables can overflow an int.
_SCHEMA = to_ddl(QUALITY_RESULT | {"failing_rows": "bigint", "total_rows": "bigint"})


class QualityLog:
    """A lake's quality log. Entries are immutable, and multiple jobs may append concurrently."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self._journal = AppendOnlyTable(
            lake.folder("data_quality.quality_results"), _SCHEMA
        )

    def take_over(self, history_df: DataFrame) -> None:
        """Seed the log with historical entries from an external log. Subsequent calls are no-ops."""
        self._journal.append(history_df, "history")

    def record(self, results_df: DataFrame, run_id: str | None) -> DataFrame:
        """Append results, each with a unique ID, the run ID and a timestamp, and return the stored entries."""
        audit_columns = {
            "result_id": F.expr("uuid()"),
            "run_id": F.lit(run_id),
            "checked_at": F.lit(wall_clock()),
        }
        part_id = uuid4().hex
        self._journal.append(
            stack(
                create_empty_df(self.spark, _SCHEMA),
                results_df.withColumns(audit_columns),
            ),
            part_id,
        )
        return self._journal.read_parts([part_id])

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self._journal.read()
