"""The run ledger: an audit log of the timing and status of extract runs."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import wall_clock
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import RUN_LOG_ENTRY, to_ddl
from tillhouse.sources.tables import AppendOnlyTable

MAX_ERROR_LENGTH = 2000
MANUAL_SOURCE = "manual_trigger"


@dataclass
class Run:
    """A run in progress. The job fills in its row counts."""

    run_id: str
    source_name: str
    run_date: date
    rows_extracted: int = 0
    rows_written: int = 0


def summarize_runs(entries: DataFrame) -> DataFrame:
    """Aggregate log entries into one row per run, dropping runs without a start entry.

    The latest complete or fail entry sets the status. A failure's error message is retained even
    if the run completes later.
    """

    def sort_key_for(*entry_types: str) -> Column:
        return F.when(
            F.col("entry_type").isin(*entry_types), F.struct("logged_at", "log_id")
        )

    def row_count_column(name: str) -> Column:
        return (
            F.when(F.col("completion").isNull(), 0)
            .otherwise(F.col(f"completion.{name}"))
            .alias(name)
        )

    end_type = F.col("end.entry_type")
    status = (
        F.when(end_type == "complete", "success")
        .when(end_type == "fail", "failed")
        .otherwise("running")
    )
    return (
        entries.filter(F.col("entry_type").isin("start", "complete", "fail"))
        .groupBy("run_id")
        .agg(
            F.min_by(
                F.struct("source_name", "run_date", "logged_at"), sort_key_for("start")
            ).alias("start"),
            F.max_by(
                F.struct("entry_type", "logged_at"), sort_key_for("complete", "fail")
            ).alias("end"),
            F.max_by(
                F.struct("rows_extracted", "rows_written"), sort_key_for("complete")
            ).alias("completion"),
            F.max_by(
                F.substring("error_message", 1, MAX_ERROR_LENGTH), sort_key_for("fail")
            ).alias("error_message"),
        )
        .filter(F.col("start").isNotNull())
        .select(
            "run_id",
            "start.source_name",
            "start.run_date",
            F.col("start.logged_at").alias("started_at"),
            F.col("end.logged_at").alias("finished_at"),
            status.alias("status"),
            row_count_column("rows_extracted"),
            row_count_column("rows_written"),
            "error_message",
        )
    )


class RunLedger:
    """Run history, stored as append-only entries so that extracts can log concurrently."""

    def __init__(self, lake: Lake):
        self._entries = AppendOnlyTable(
            lake.folder("pipeline_meta.run_entries"), to_ddl(RUN_LOG_ENTRY)
        )

    def start(self, source_name: str, run_date: date) -> Run:
        """Log a new run as running."""
        run = Run(str(uuid4()), source_name, run_date)
        self._log(run, "start")
        return run

    def complete(self, run: Run) -> None:
        """Log a run as successful, with its row counts."""
        self._log(
            run,
            "complete",
            rows_extracted=run.rows_extracted,
            rows_written=run.rows_written,
        )

    def fail(self, run: Run, error: BaseException | str) -> None:
        """Log a run as failed, truncating the error message to `MAX_ERROR_LENGTH`."""
        self._log(run, "fail", error_message=str(error)[:MAX_ERROR_LENGTH])

    def trigger(self, run_date: date) -> Run:
        """Log the start of a manually triggered run."""
        return self.start(MANUAL_SOURCE, run_date)

    @contextmanager
    def run(self, source_name: str, run_date: date) -> Iterator[Run]:
        """Track the enclosed block as a run, logging its start and its success or failure. Exceptions are re-raised."""
        run = self.start(source_name, run_date)
        try:
            yield run
        except Exception as error:
            self.fail(run, error)
            raise
        self.complete(run)

    def apply(self, entries: DataFrame) -> None:
        """Append entries from an external run log. Duplicate entries do not affect the run summaries."""
        self._entries.append(entries)

    def runs(self) -> DataFrame:
        """Return one row per run, as computed by `summarize_runs`."""
        return summarize_runs(self._entries.read())

    def unsettled_dates(self) -> set[date]:
        """Return the dates of failed or unfinished runs with no later successful run for the same source."""
        runs = self.runs()
        is_success = F.col("status") == "success"
        last_successes = (
            runs.filter(is_success)
            .groupBy("source_name")
            .agg(F.max("started_at").alias("settled_at"))
        )
        incomplete_runs = lookup_join(
            runs.filter(~is_success), last_successes, "source_name", "left"
        )
        dates = (
            incomplete_runs.filter("settled_at IS NULL OR started_at > settled_at")
            .select("run_date")
            .distinct()
        )
        return {run_date for (run_date,) in dates.collect()}

    def _log(self, run: Run, entry_type: str, **details: object) -> None:
        entry = {
            "run_id": run.run_id,
            "source_name": run.source_name,
            "run_date": run.run_date,
            **details,
        }
        self._entries.note(
            entry
            | {
                "entry_type": entry_type,
                "logged_at": wall_clock(),
                "log_id": time.time_ns(),
            }
        )


def run_ledger(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Apply the run log to the stored ledger and publish it with one row per run."""
    lake = Lake(spark, lake_dir)
    ledger = RunLedger(lake)
    ledger.apply(read_raw(spark, data_dir, "run_log"))
    return lake.replace("pipeline_meta.pipeline_runs", ledger.runs())
