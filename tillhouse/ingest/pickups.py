"""Exactly-once ingestion of landing zone files: daily inventory CSV and clickstream JSON."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.monitoring.ledger import Run, RunLedger
from tillhouse.operators.frames import to_struct_type
from tillhouse.quality import contracts
from tillhouse.quality.log import QualityLog
from tillhouse.session import cached, run_concurrently
from tillhouse.sources import event_json, inventory_csv
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import STOCK_COUNT, WEB_EVENT, to_ddl

logger = logging.getLogger(__name__)


def _load_inventory(lake: Lake, lines: DataFrame, run: Run) -> None:
    """Parse the lines once for the bronze write, quarantine and contract validation; record row counts on `run`."""
    with cached(
        inventory_csv.parse_lines(
            lines.withColumn("position", inventory_csv.line_position())
        )
    ) as parsed:
        records, rejected = inventory_csv.split_records(parsed)
        stock_counts = inventory_csv.cast_stock_counts(records).select(
            *STOCK_COUNT, "position"
        )
        stock_counts = stock_counts.withColumn("file_date", F.lit(run.run_date))
        run.rows_written, rejected_count, _ = run_concurrently(
            lake.spark,
            lambda: Bronze(lake).write("inventory", stock_counts, run.run_date).count(),
            lambda: lake.set_aside(
                "inventory", rejected.drop("position"), run.run_date.isoformat()
            ).count(),
            lambda: contracts.validate(
                records, contracts.INVENTORY, QualityLog(lake), run.run_id
            ),
        )
    run.rows_extracted = run.rows_written + rejected_count


def ingest_inventory_file(
    lake: Lake, run_date: date, landing_dir: str | None = None
) -> DataFrame:
    """Load the landed inventory file for `run_date`, if there is one, and return the day's bronze rows.

    A corrected file for the same date replaces the earlier one.
    """
    landing = LandingZone(lake, "inventory", landing_dir)
    with RunLedger(lake).run("inventory", run_date) as run:
        if not landing.waiting(inventory_csv.file_name(run_date)):
            logger.warning("no inventory file for %s", run_date)
        while claim := landing.claim(
            run_date.isoformat(), inventory_csv.file_name(run_date), run_date
        ):
            _load_inventory(lake, landing.lines(claim), run)
            landing.archive(claim)
    return Bronze(lake).read("inventory", to_struct_type(to_ddl(STOCK_COUNT)), run_date)


def _load_events(
    lake: Lake, lines: DataFrame, run_date: date, load_id: str
) -> list[int]:
    """Parse the lines once, write valid events to bronze and quarantine rejected lines; return both counts."""
    with cached(event_json.parse_events(lines)) as parsed:
        events = parsed.filter(F.col("verdict") == event_json.GOOD).select(*WEB_EVENT)
        return run_concurrently(
            lake.spark,
            lambda: Bronze(lake).write("events", events, run_date, load_id).count(),
            lambda: lake.set_aside(
                "events", event_json.get_rejected_lines(parsed), load_id
            ).count(),
        )


def ingest_event_files(
    lake: Lake, run_date: date, landing_dir: str | None = None
) -> DataFrame:
    """Load all landed event files and return the day's bronze rows.

    An interrupted load is completed under its original run date. In the ledger,
    rows_extracted minus rows_written is the number of rejected lines.
    """
    landing = LandingZone(lake, "events", landing_dir)
    with RunLedger(lake).run("events", run_date) as run:
        while claim := landing.claim("events", event_json.FILE_PATTERN, run_date):
            written_count, rejected_count = _load_events(
                lake, landing.lines(claim), claim.run_date, claim.load
            )
            run.rows_extracted += written_count + rejected_count
            run.rows_written += written_count
            landing.archive(claim)
    return Bronze(lake).read("events", to_struct_type(to_ddl(WEB_EVENT)), run_date)


def land_inventory(lake: Lake, lines: DataFrame) -> None:
    """Write inventory lines to the landing zone as dated files, simulating delivery from the warehouses."""
    landing = LandingZone(lake, "inventory")
    landing.deliver(
        landing.stage(lines, inventory_csv.format_file_name(F.col("file_date")))
    )


def _event_file_name(name: Column) -> Column:
    """Return `name` if it is filesystem-safe and matches the ingestion file pattern, otherwise an MD5-based name."""
    return F.when(name.rlike(r"\A[A-Za-z0-9][\w.-]*\.json\z"), name).otherwise(
        F.concat(F.md5(name), F.lit(".json"))
    )


def land_events(lake: Lake, lines: DataFrame) -> None:
    """Write event lines to the landing zone as files, simulating delivery from the web servers."""
    landing = LandingZone(lake, "events")
    landing.deliver(landing.stage(lines, _event_file_name(F.col("file_name"))))


def extract_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Land the inventory files and load the one for `run_date` into bronze; the rest remain in the landing zone."""
    lake = Lake(spark, lake_dir)
    land_inventory(lake, read_raw(spark, data_dir, "inventory_lines"))
    return ingest_inventory_file(lake, run_date)


def extract_events(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Land the event files and load valid lines into bronze; rejected lines are counted and quarantined."""
    lake = Lake(spark, lake_dir)
    land_events(lake, read_raw(spark, data_dir, "event_lines"))
    return ingest_event_files(lake, run_date).select(
        *event_json.flattened_event_columns(), "_source", "_run_date"
    )
