"""Session analytics: session summaries, purchase attribution, and product page ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.decimals import money_sum, zero_if_null
from tillhouse.functions.times import HOUR
from tillhouse.operators.frames import stack
from tillhouse.operators.graph import page_rank
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import as_of_join, with_previous_row
from tillhouse.session import checkpoint
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import FUNNEL_STEPS

ATTRIBUTION_WINDOW = 168 * HOUR
UNKNOWN_SOURCE = "unknown"


def _partition_by_event_type(events: DataFrame) -> DataFrame:
    """Materialize projected events in the shared folder, partitioned by type so later scans can prune."""
    path = Lake(events.sparkSession).folder("steps").path
    events.write.partitionBy("event_type").parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path)


def _compute_funnel_depths(events: DataFrame) -> DataFrame:
    """Count the funnel steps completed in order by each session that reached the first step.

    Greedily matching each step to its earliest eligible event maximizes the depth. Each pass
    reads only the events for its own step.
    """

    def get_step_events(step: str) -> DataFrame:
        return events.filter(F.col("event_type") == step).select(
            "session_id", "event_time"
        )

    def get_earliest_per_session(df: DataFrame, depth: int) -> DataFrame:
        return df.groupBy("session_id").agg(
            F.min("event_time").alias("reached_at"), F.lit(depth).alias("depth")
        )

    reached = [get_earliest_per_session(get_step_events(FUNNEL_STEPS[0]), 1)]
    for depth, step in enumerate(FUNNEL_STEPS[1:], start=2):
        candidates = lookup_join(get_step_events(step), reached[-1], "session_id")
        reached.append(
            get_earliest_per_session(
                candidates.filter(F.col("event_time") >= F.col("reached_at")), depth
            )
        )
    return (
        stack(*reached).groupBy("session_id").agg(F.max("depth").alias("funnel_depth"))
    )


def session_summary(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write one row per session with its visitor, entry page, length and ordered funnel depth."""
    events = read_raw(spark, data_dir, "web_events")
    sort_key = F.struct("event_time", "event_id")
    sessions = (
        events.select(
            "event_id", "session_id", "user_id", "event_type", "page_url", "event_time"
        )
        .distinct()
        .groupBy("session_id")
        .agg(
            F.min_by("user_id", F.when(F.col("user_id").isNotNull(), sort_key)).alias(
                "user_id"
            ),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.min_by("page_url", sort_key).alias("entry_url"),
            F.count("*").alias("event_count"),
            F.bool_or(F.col("event_type") == "purchase_complete").alias("purchased"),
        )
    )
    funnel_events = events.filter(F.col("event_type").isin(*FUNNEL_STEPS))
    steps = _partition_by_event_type(
        funnel_events.select("session_id", "event_type", "event_time", "product_id")
    )
    view_counts = (
        steps.filter(F.col("event_type") == "product_view")
        .groupBy("session_id")
        .agg(F.count_distinct("product_id").alias("products_viewed"))
    )
    summary = sessions.join(view_counts, "session_id", "left").join(
        _compute_funnel_depths(steps), "session_id", "left"
    )
    summary = summary.select(
        *sessions.drop("purchased").columns,
        zero_if_null("products_viewed").alias("products_viewed"),
        zero_if_null("funnel_depth").alias("funnel_depth"),
        "purchased",
    )
    return Lake(spark, lake_dir).replace("gold.session_summary", summary)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to traffic sources using first-touch and last-touch models.

    Touches are the visitor's session starts in the 7 days up to the purchase. If there are none,
    the purchase's own traffic source is used.
    """
    events = read_raw(spark, data_dir, "web_events").select(
        "event_id",
        "event_type",
        "user_id",
        F.unix_micros("event_time").alias("time"),
        F.coalesce("props.traffic_source", F.lit(UNKNOWN_SOURCE)).alias("source"),
        F.col("props.order_value").alias("value"),
    )
    touches = (
        events.filter(
            (F.col("event_type") == "session_start") & F.col("user_id").isNotNull()
        )
        .groupBy("user_id", "time")
        .agg(
            F.min_by("source", "event_id").alias("first"),
            F.max_by("source", "event_id").alias("last"),
        )
    )
    purchases = events.filter(F.col("event_type") == "purchase_complete").distinct()

    # The last touch is the latest one at or before the purchase. With timestamps negated, the first
    # touch is the latest one at or before the window start, so one as-of join serves both models.
    time = F.col("time")
    touch_times = F.create_map(F.lit("last"), time, F.lit("first"), -time)
    probe_times = F.create_map(
        F.lit("last"), time, F.lit("first"), ATTRIBUTION_WINDOW - time
    )
    touches = touches.select(
        "user_id", F.explode(touch_times).alias("model", "at"), "first", "last"
    )
    probes = purchases.select(
        "user_id",
        F.explode(probe_times).alias("model", "at"),
        "event_id",
        "source",
        "value",
    )
    attributed = as_of_join(
        probes, touches, ["user_id", "model"], "at", tie_break="event_id"
    )

    has_touch_in_window = F.col("at") - F.col("version.at") <= ATTRIBUTION_WINDOW
    touch_source = F.when(F.col("model") == "first", F.col("version.first")).otherwise(
        F.col("version.last")
    )
    aggregations = []
    for model in ("first", "last"):
        matches_model = F.col("model") == model
        aggregations.append(F.count_if(matches_model).alias(f"{model}_touch_purchases"))
        aggregations.append(
            money_sum(F.when(matches_model, F.col("value"))).alias(
                f"{model}_touch_revenue"
            )
        )
    source = F.when(has_touch_in_window, touch_source).otherwise(F.col("source"))
    return attributed.groupBy(source.alias("traffic_source")).agg(*aggregations)


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank viewed products by PageRank over transitions between product pages. Scores average 1."""
    views = (
        read_raw(spark, data_dir, "web_events")
        .filter(
            (F.col("event_type") == "product_view") & F.col("product_id").isNotNull()
        )
        .select("session_id", "event_time", "event_id", "product_id")
        .distinct()
    )
    transitions = checkpoint(
        with_previous_row(
            views, ["session_id"], ["event_time", "event_id"], "product_id"
        )
        .groupBy(
            F.col("previous.product_id").alias("source"),
            F.col("product_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    edges = transitions.filter(F.col("source") != F.col("target"))
    scores = page_rank(
        transitions.select(F.col("target").alias("node")).distinct(), edges
    )
    for node_col, name in (("target", "moves_in"), ("source", "moves_out")):
        scores = scores.join(
            edges.groupBy(F.col(node_col).alias("node")).agg(
                F.sum("weight").alias(name)
            ),
            "node",
            "left",
        )
    return scores.fillna(0, ["moves_in", "moves_out"]).select(
        F.col("node").alias("product_id"), "moves_in", "moves_out", "score"
    )
