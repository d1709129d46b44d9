"""Clickstream pipeline: load event files into bronze, deduplicate them in silver and build the conversion funnel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, scheduled_time
from tillhouse.functions.times import utc_date
from tillhouse.ingest.intake import landed, ingest_raw_tables
from tillhouse.ingest.pickups import land_events, ingest_event_files
from tillhouse.models.merged import IncrementalSilverTable, sync_silver_tables
from tillhouse.models.warehouse import Warehouse
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.operators.frames import stack
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw import read_raw


def refresh_funnel(
    spark: SparkSession, landing_dir: str, lake_dir: str, *, run_date: date = AS_OF
) -> DataFrame:
    """Ingest all landed event files, merge bronze events into silver, then rebuild and return the funnel mart.

    Late-arriving events are always accepted and may move their session to an earlier date.
    """
    lake = Lake(spark, lake_dir)
    with RunLedger(lake).run("refresh_funnel", run_date):
        ingest_event_files(lake, run_date, landing_dir)
        sync_silver_tables(lake, "stg_events")
        return Warehouse(spark, None, lake_dir, run_date).rebuild(
            "mart_funnel_daily", scheduled_time(run_date)
        )


def clickstream_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Refresh the funnel for the previous day and `run_date`, each with the files landed by then, and return both."""
    lake = Lake(spark, lake_dir)
    event_lines = read_raw(spark, data_dir, "event_lines")
    previous_date = run_date - timedelta(1)
    ingest_raw_tables(lake, landed(spark, data_dir, "events"), previous_date)
    in_first_batch = F.col("landed_at") <= scheduled_time(previous_date)
    funnels = []
    for batch_date, batch_filter in (
        (previous_date, in_first_batch),
        (run_date, ~in_first_batch),
    ):
        land_events(lake, event_lines.filter(batch_filter))
        funnel = refresh_funnel(
            spark,
            LandingZone(lake, "events").folder.path,
            lake.root.path,
            run_date=batch_date,
        )
        sessions = (
            IncrementalSilverTable(lake, "stg_events").read().groupBy("session_id")
        )
        sessions = sessions.agg(
            utc_date(F.min("event_time")).alias("date"), F.count("*").alias("events")
        )
        event_counts = sessions.groupBy("date").agg(
            F.sum("events").alias("event_count")
        )
        funnels.append(
            funnel.join(event_counts, "date").select(
                F.lit(batch_date).alias("run_date"), "*"
            )
        )
    return stack(*funnels)
