"""K-means customer segmentation by activity, profitability and delivery performance."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    when,
)

from orderline.errors import NotConvergedError
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import safe_divide
from orderline.operators.frames import aggregate_per_column
from orderline.operators.measures import is_eligible_order_line, summarize
from orderline.sources.tables import TableFolder, Tables
from orderline.sources.workspace import checkpoint
from orderline.warehouse.star import StarSchema

FEATURES = ("log_orders", "log_sales", "margin", "late_share")

_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 5
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.003


def cluster_customers(
    star: StarSchema, output: TableFolder, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's features and k-means `cluster`, and write `scaling` and `centres`."""
    customers = checkpoint(build_customer_features(star.fact))
    scaling = output.write(
        "scaling", aggregate_per_column(customers, FEATURES, _mean_and_stddev)
    )

    distinct_features = customers.groupBy(*FEATURES).count()
    points = distinct_features.select(
        array_to_vector(_standardize_features(scaling)).alias("features"), "count"
    )
    centroids = _fit_centroids(checkpoint(points), num_clusters, seed)
    table = pa.table(
        [np.arange(len(centroids), dtype="int32"), *centroids.T], ["cluster", *FEATURES]
    )
    centroids_df = output.write("centres", output.spark.createDataFrame(table))
    return assign_clusters(customers, {"scaling": scaling, "centres": centroids_df})


def build_customer_features(fact: DataFrame) -> DataFrame:
    """Build one feature row per customer with an eligible order.

    Log transforms and clipping limit the influence of outliers.
    """
    lines = fact.where(is_eligible_order_line() & all_not_null("customer_id"))
    clipped_margin = greatest(least("margin", lit(1.0)), lit(-1.0))
    return summarize(lines, ["customer_id"]).select(
        "customer_id",
        log1p("order_count").alias("log_orders"),
        log1p(greatest("net_sales", lit(0))).alias("log_sales"),
        when(col("net_sales") > 0, clipped_margin).otherwise(0.0).alias("margin"),
        safe_divide("late_orders", "order_count").alias("late_share"),
    )


def assign_clusters(customers: DataFrame, model: Tables) -> DataFrame:
    """Add the nearest `cluster` to `build_customer_features` rows, using stored model tables."""
    point = col("_point")
    squared_distances = [
        sum((point[index] - centroid[name]) ** 2 for index, name in enumerate(FEATURES))
        for centroid in sorted(model["centres"].collect())
    ]
    distance_array = array(*squared_distances).cast("array<double>")
    nearest = (array_position(distance_array, array_min(distance_array)) - 1).cast(
        "int"
    )
    scaled_df = customers.withColumn("_point", _standardize_features(model["scaling"]))
    return scaled_df.select(*customers.columns, nearest.alias("cluster"))


def _mean_and_stddev(feature: str) -> dict[str, Column]:
    # Rounding error would give a constant feature a tiny variance, which scaling would amplify.
    has_variance = F.min(feature) < F.max(feature)
    return {
        "mean": avg(feature),
        "std_dev": when(has_variance, stddev_pop(feature)).otherwise(0.0),
    }


def _standardize_features(scaling: DataFrame) -> Column:
    """Return the standardized features as an array. Constant features become 0."""
    scaled = {
        name: (col(name) - mean) / std_dev if std_dev else lit(0.0)
        for name, mean, std_dev in scaling.collect()
    }
    return array(*[scaled[name] for name in FEATURES])


def _fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Fit k-means on weighted distinct points, retrying on empty clusters or non-convergence."""
    if points.count() <= num_clusters:
        singleton_centroids = sorted(
            point.features.tolist() for point in points.collect()
        )
        return np.reshape(singleton_centroids, (-1, len(FEATURES)))

    for attempt in range(_MAX_ATTEMPTS):
        k_means = KMeans(
            k=num_clusters, weightCol="count", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        model = k_means.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == num_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return np.array(
                sorted(centroid.tolist() for centroid in model.clusterCenters())
            )
    raise NotConvergedError(
        f"No {num_clusters} settled clusters were found in {_MAX_ATTEMPTS} attempts"
    )
