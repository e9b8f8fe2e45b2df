"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, datediff

from quayside.catalog.model import Tables
from quayside.functions.measures import total
from quayside.models.features import clipped_log1p, build_z_score_columns
from quayside.plans.common import max_event_time
from quayside.runtime import run_concurrently, truncate_lineage

RFM_FEATURES = ("recency_days", "orders", "spend")
# k-means only finds a local optimum, so it is run with several seeds and the best result is kept.
SEEDS = (1, 2, 3)


def segment_customers(tables: Tables, num_segments: int = 5) -> DataFrame:
    """Cluster known customers with at least one order, using k-means on standardised RFM features.

    All three features are heavily skewed, so they are log-transformed first.
    """
    customers = truncate_lineage(
        tables["stg_orders"]
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("orders"),
            total("line_total").alias("spend"),
        )
        .join(tables["dim_customers"].select("customer_id"), "customer_id")
        .withColumn("recency_days", datediff(max_event_time(tables), "last_order"))
        .select(
            "customer_id",
            *RFM_FEATURES,
            *(clipped_log1p(c).alias(f"log_{c}") for c in RFM_FEATURES),
        )
    )
    z_scores = build_z_score_columns(
        customers, [f"log_{name}" for name in RFM_FEATURES]
    )
    if not z_scores:
        return customers.selectExpr("customer_id", *RFM_FEATURES, "0 AS cluster_id")
    features_df = customers.withColumn(
        "features", array_to_vector(array(*z_scores.values()))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, tol=0.01, predictionCol="cluster_id"
        ).fit(features_df)

    models = run_concurrently(
        customers.sparkSession, [partial(fit_kmeans, seed) for seed in SEEDS]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "customer_id", *RFM_FEATURES, "cluster_id"
    )
