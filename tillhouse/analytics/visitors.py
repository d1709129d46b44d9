"""Visitor analytics: active visitor counts, top pages, and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.picks import top
from tillhouse.session import checkpoint
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw

SUMMARY_TABLE = "gold.visitor_summaries"
VISITOR_WINDOWS = (1, 7, 30)
# HyperLogLog with 2^14 registers: at most 16 KB a day, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_daily_summaries(events: DataFrame) -> DataFrame:
    """Aggregate events by date into an exact `event_count` and a mergeable HLL sketch of `visitors`."""
    # The sketch ignores empty strings, which are valid visitor ids, so add a prefix.
    visitor_key = F.concat(F.lit("#"), "user_id")
    return (
        events.select("event_id", utc_date("event_time").alias("date"), "user_id")
        .distinct()
        .groupBy("date")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(visitor_key, SKETCH_PRECISION).alias("visitors"),
        )
    )


def _estimate_visitors(condition: Column) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(F.when(condition, F.col("visitors")), True)
    )


def estimate_visitors_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct visitors over an inclusive date range using only the daily summaries."""
    return summaries.agg(
        _estimate_visitors(F.col("date").between(start_date, end_date))
    ).first()[0]


def approx_active_visitors(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write daily visitor sketches and estimate rolling 1-, 7- and 30-day distinct visitors for each date."""
    summaries = Lake(spark, lake_dir).replace(
        SUMMARY_TABLE, build_daily_summaries(read_raw(spark, data_dir, "web_events"))
    )
    days_back = F.col("days_back")
    return (
        summaries.withColumn(
            "days_back",
            F.explode(F.sequence(F.lit(0), F.lit(max(VISITOR_WINDOWS) - 1))),
        )
        .groupBy((F.col("date") + days_back).alias("date"))
        .agg(
            F.max(F.when(days_back == 0, F.col("event_count"))).alias("event_count"),
            *(
                _estimate_visitors(days_back < days).alias(f"visitors_{days}d")
                for days in VISITOR_WINDOWS
            ),
        )
        .filter("event_count IS NOT NULL")
    )


def approx_top_pages(
    spark: SparkSession, data_dir: str, *, limit: int = 50
) -> DataFrame:
    """Return the most requested page URLs.

    Deduplicating redelivered events already requires a full shuffle. Counting is cheap by
    comparison, so the counts are exact and a sketch would offer no benefit.
    """
    events = (
        read_raw(spark, data_dir, "web_events")
        .filter("page_url IS NOT NULL")
        .select("event_id", "page_url")
    )
    page_counts = (
        events.distinct()
        .groupBy("page_url")
        .agg(F.count("*").alias("estimated_events"))
    )
    return top(page_counts, [F.desc("estimated_events"), "page_url"], limit)


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor ids that share sessions, directly or transitively, and label each group with its smallest id."""
    events = read_raw(spark, data_dir, "web_events").filter("user_id IS NOT NULL")
    session_users = events.select("session_id", "user_id").distinct()
    # Linking each visitor to one anchor per session connects them all without generating every pair.
    anchors = session_users.groupBy("session_id").agg(F.min("user_id").alias("anchor"))
    edges = checkpoint(
        lookup_join(session_users, anchors, "session_id")
        .groupBy("user_id", "anchor")
        .count()
    )
    components = connected_components(
        edges.select(F.col("user_id").alias("a"), F.col("anchor").alias("b"))
    )

    anchored_session_count = F.sum(
        F.when(F.col("user_id") == F.col("anchor"), F.col("count"))
    )
    visitors = (
        edges.groupBy("user_id")
        .agg(anchored_session_count.alias("sessions"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("identity_id", F.coalesce("root", "user_id"))
    )
    groups = visitors.groupBy("identity_id").agg(
        F.count("*").alias("group_size"), F.sum("sessions").alias("group_sessions")
    )
    return lookup_join(visitors, groups, "identity_id").select(
        "user_id", "identity_id", "group_size", "group_sessions"
    )
