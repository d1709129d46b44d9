"""Session-level purchase propensity, predicted from browsing behaviour before any cart activity."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import zero_if_null
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw

# To avoid target leakage, features exclude everything from the first of these events onward.
BUYING_STEPS = ("add_to_cart", "checkout_start", "purchase_complete")
_NUM_HASHED_FEATURES = 4096


def build_session_features(events_df: DataFrame) -> DataFrame:
    """Return each session's `started_on`, `purchased` label and `features` from events before any buying step."""
    events_df = events_df.select(
        "event_id",
        "session_id",
        "event_type",
        "event_time",
        "props.device_type",
        "props.traffic_source",
        "props.time_on_page_seconds",
    )
    event_type = F.col("event_type")
    buying_events_df = events_df.filter(event_type.isin(*BUYING_STEPS))
    buying_start_df = buying_events_df.groupBy("session_id").agg(
        F.min("event_time").alias("buying_at")
    )
    is_browsing = F.col("buying_at").isNull() | (
        F.col("event_time") < F.col("buying_at")
    )
    is_product_view = is_browsing & (event_type == "product_view")
    dwell_seconds = F.when(
        F.col("time_on_page_seconds") >= 0, F.col("time_on_page_seconds")
    )

    def first_non_null(name: str) -> Column:
        return F.min_by(
            name,
            F.when(
                is_browsing & F.col(name).isNotNull(),
                F.struct("event_time", "event_id"),
            ),
        )

    features = {
        "device": first_non_null("device_type"),
        "source": first_non_null("traffic_source"),
        "saw_product": F.bool_or(is_product_view),
        "product_views": F.log1p(F.count_if(is_product_view)),
        "page_views": F.log1p(F.count_if(is_browsing & (event_type == "page_view"))),
        "seconds": F.log1p(zero_if_null(F.sum(F.when(is_browsing, dwell_seconds)))),
        "seconds_per_page": F.log1p(
            zero_if_null(F.avg(F.when(is_browsing, dwell_seconds)))
        ),
        "seconds_per_product": F.log1p(
            zero_if_null(F.avg(F.when(is_product_view, dwell_seconds)))
        ),
    }
    sessions_df = (
        lookup_join(events_df.distinct(), buying_start_df, "session_id", "left")
        .groupBy("session_id")
        .agg(
            utc_date(F.min("event_time")).alias("started_on"),
            F.bool_or(event_type == "purchase_complete").alias("purchased"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(sessions_df).drop(*features)


def train(sessions_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the output of `build_session_features` and save the model."""
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=50, tol=1e-4
    )
    estimator.fit(
        sessions_df.withColumn("label", F.col("purchased").cast("double"))
    ).save(model_path)


def score(sessions_df: DataFrame, model_path: str) -> DataFrame:
    """Predict purchase probabilities for the output of `build_session_features` using a saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(sessions_df)
    return scored_df.select(
        "session_id",
        "purchased",
        vector_to_array("probability")[1].alias("probability"),
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = AS_OF - timedelta(14),
    lake_dir: str | None = None,
) -> DataFrame:
    """Train on sessions that started before `cut_off` and predict the purchase probability of the rest.

    If there is no training data, the probability defaults to 0.5.
    """
    sessions_df = checkpoint(
        build_session_features(read_raw(spark, data_dir, "web_events"))
    )
    train_df = sessions_df.filter(F.col("started_on") < cut_off)
    test_df = sessions_df.filter(F.col("started_on") >= cut_off)
    if train_df.isEmpty():
        return test_df.select(
            "session_id", "purchased", F.lit(0.5).alias("probability")
        )
    model_dir = (
        Lake(spark, lake_dir).root
        / f"models/purchase_propensity/{cut_off}-{uuid4().hex[:8]}"
    )
    train(train_df, model_dir.path)
    return score(test_df, model_dir.path)
