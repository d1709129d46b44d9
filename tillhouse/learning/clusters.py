"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.clock import AS_OF
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import checkpoint

FEATURES = ("recency_days", "order_count", "revenue")
CENTRES_TABLE = "gold.customer_cluster_centres"
_CENTRES_SCHEMA = "cluster_id int, centre array<double>, features array<string>, means array<double>, deviations array<double>"


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 5,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised recency, order count and revenue.

    The cluster centres are stored with the scaling parameters, which is enough to assign new customers to a cluster.
    """
    warehouse = Warehouse(spark, data_dir, lake_dir, as_of)
    rfm_df = checkpoint(
        compute_rfm_metrics(warehouse).withColumn(
            "recency_days", F.greatest("recency_days", F.lit(0))
        )
    )
    log_features = [F.log1p(name) for name in FEATURES]
    stats_df = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    )
    buyer_count, means, stddevs = stats_df.first()
    if not buyer_count:
        return rfm_df.withColumn("cluster_id", F.lit(0))

    scaled = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=clusters, maxIter=200, tol=1e-3, seed=1, predictionCol="cluster_id"
    ).fit(features_df)

    scaling_params = {"features": FEATURES, "means": means, "deviations": stddevs}
    centres = (
        {"cluster_id": cluster_id, "centre": centre.tolist(), **scaling_params}
        for cluster_id, centre in enumerate(model.clusterCenters())
    )
    warehouse.lake.replace(
        CENTRES_TABLE, create_literal_df(spark, _CENTRES_SCHEMA, centres)
    )
    return model.transform(features_df).drop("features")
