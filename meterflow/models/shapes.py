"""Load shapes: the distribution of energy use over a day, normalized to be independent of building size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import utc_day, utc_hour
from meterflow.functions.values import is_finite, sum_if
from meterflow.operators.neighbours import find_nearest_at_other_sites
from meterflow.operators.readings import filter_valid_readings
from meterflow.session import materialize

BLOCKS_PER_DAY = 12
MIN_BLOCK_WH = 1e-6


def compute_load_shapes(readings: DataFrame) -> DataFrame:
    """Return `total_wh` and a `vector` of its shares per two-hour block, for site-days with energy in every block."""
    blocks = filter_valid_readings(readings, topics.ENERGY_DEVICES).select(
        "site_id",
        utc_day("ts").alias("day"),
        F.floor(utc_hour("ts") * BLOCKS_PER_DAY / 24).alias("block"),
        "value",
    )
    block_columns = [f"block_{index}" for index in range(BLOCKS_PER_DAY)]
    daily = blocks.groupBy("site_id", "day").agg(
        *(
            F.zeroifnull(sum_if(F.col("block") == index)).alias(name)
            for index, name in enumerate(block_columns)
        )
    )
    shares = F.array(*(F.col(name) / F.col("total_wh") for name in block_columns))
    return (
        daily.withColumn("total_wh", sum(map(F.col, block_columns)))
        .filter((F.least(*block_columns) > MIN_BLOCK_WH) & is_finite("total_wh"))
        .select("site_id", "day", "total_wh", shares.alias("vector"))
    )


def find_similar_days(readings: DataFrame, k: int = 5, reach: float = 1.0) -> DataFrame:
    """Find the `k` nearest neighbours at other sites for each site-day with a load shape.

    The search is exact by default. A `reach` below 1 is faster, with an approximation factor of 1 / `reach`.
    """
    shapes = materialize(compute_load_shapes(readings).drop("total_wh"), "shapes")
    return find_nearest_at_other_sites(shapes, BLOCKS_PER_DAY, k, reach)


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Cluster the output of `compute_load_shapes` with k-means.

    Returns the days with their `cluster_id` and `distance` to the cluster's mean shape, and the clusters
    with their number of `days` and `mean_shape`.
    """
    shapes = materialize(shapes, "shapes")
    centroids = [[1 / BLOCKS_PER_DAY] * BLOCKS_PER_DAY]
    if not shapes.isEmpty():
        model = KMeans(k=num_clusters, seed=1, maxIter=50).fit(
            shapes.select(array_to_vector("vector").alias("features"))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # K-means can return too few clusters when most days are similar. Seed each new one with the farthest shape.
    while (
        len(nonempty_clusters := _compute_centroids(shapes, centroids).collect())
        < num_clusters
    ):
        centroids = [
            centroids[cluster.cluster_id] for cluster in nonempty_clusters
        ] or centroids
        min_distance = F.array_min(_centroid_distances(centroids))
        farthest_shape = (
            shapes.filter(min_distance > 0)
            .orderBy(min_distance.desc(), "vector")
            .first()
        )
        if farthest_shape is None:
            nonempty_clusters = _compute_centroids(shapes, centroids).collect()
            break
        centroids.append(farthest_shape.vector)

    cluster_means = shapes.sparkSession.createDataFrame(
        nonempty_clusters, "cluster_id int, days long, mean_shape array<double>"
    )
    assignments = _assign_clusters(shapes, centroids).join(
        F.broadcast(cluster_means), "cluster_id"
    )
    distance = _euclidean_distance(F.col("mean_shape")).alias("distance")
    return (
        assignments.select("site_id", "day", "total_wh", "cluster_id", distance),
        cluster_means,
    )


def _euclidean_distance(other: Column) -> Column:
    squared_diffs = F.zip_with("vector", other, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _centroid_distances(centroids: Sequence[list[float]]) -> Column:
    return F.array(*(_euclidean_distance(F.lit(centroid)) for centroid in centroids))


def _assign_clusters(shapes: DataFrame, centroids: Sequence[list[float]]) -> DataFrame:
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return shapes.withColumn("distances", _centroid_distances(centroids)).withColumn(
        "cluster_id", nearest_index.cast("int")
    )


def _compute_centroids(
    shapes: DataFrame, centroids: Sequence[list[float]]
) -> DataFrame:
    mean = F.array(*(F.avg(F.col("vector")[block]) for block in range(BLOCKS_PER_DAY)))
    return (
        _assign_clusters(shapes, centroids)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("days"), mean.alias("mean_shape"))
    )
