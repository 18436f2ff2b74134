"""Cluster daily price curves by shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.numeric import value_range
from gridspread.functions.times import utc_day
from gridspread.operators.joins import broadcast_if_small
from gridspread.operators.prices import hourly_prices
from gridspread.sources.scratch import materialize

_MIN_RANGE = 0.001


def daily_shapes(prices: DataFrame) -> DataFrame:
    """Return 24 hourly prices, min-max scaled to [0, 1], for each zone and complete, non-constant UTC day."""
    shape = F.transform(
        "hours.mean_price",
        lambda price: (price - F.col("lowest")) / F.col("hourly_range"),
    )
    return (
        hourly_prices(prices)
        .groupBy("zone", utc_day("hour_start").alias("day"))
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_start", "mean_price"))).alias(
                "hours"
            ),
            F.min("mean_price").alias("lowest"),
            value_range("mean_price").alias("hourly_range"),
        )
        .filter((F.size("hours") == 24) & (F.col("hourly_range") > _MIN_RANGE))
        .select("zone", "day", "hourly_range", shape.alias("shape"))
    )


def cluster_daily_shapes(
    prices: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each daily shape to one of at most ``n_clusters`` k-means clusters, with its distance to the centroid."""
    shapes = materialize(daily_shapes(prices), "shapes").withColumn(
        "features", array_to_vector("shape")
    )
    if n_clusters == 1 or shapes.select("shape").distinct().limit(2).count() < 2:
        clustered = shapes.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=40, tol=0.005, predictionCol="cluster_id"
        )
        clustered = k_means.fit(shapes).transform(shapes)

    centroids = clustered.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_shape")
    )
    differences = F.zip_with("shape", "mean_shape", lambda value, mean: value - mean)
    distance = F.sqrt(
        F.aggregate(differences, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    with_centroids = clustered.join(
        broadcast_if_small(centroids, n_clusters), "cluster_id"
    )
    return with_centroids.select(
        "zone", "day", "hourly_range", "cluster_id", distance.alias("distance")
    )
