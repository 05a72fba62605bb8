"""K-means clustering with no empty clusters and stable cluster IDs."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, col, lit

Point = tuple[float, ...]

_MAX_ITERATIONS = 300
# Differences beyond this many decimal places are floating-point noise from summation order.
_DIGITS = 10


def fit_centroids(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    min_stable_ratio: float = 0.995,
    seed: int = 1,
) -> list[Point]:
    """Fit ``k`` centroids, or one per distinct point if there are fewer than ``k``.

    MLlib provides the initial centroids, but may leave a cluster empty or stop early. Further
    iterations reseed empty clusters at the point farthest from its centroid. They converge once
    at least ``min_stable_ratio`` of the points would keep their assignment if each centroid moved
    to its cluster mean. Centroids are sorted by those means. Each iteration collects up to ``k``
    cluster summaries to the driver.
    """
    if df.isEmpty():
        return []
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df
    )
    initial = (
        KMeans(k=k, seed=seed, tol=1e-3, maxIter=_MAX_ITERATIONS)
        .fit(vectors)
        .clusterCenters()
    )
    centroids = sorted(
        {tuple(centroid.round(_DIGITS + 2).tolist()) for centroid in initial}
    )

    for _ in range(_MAX_ITERATIONS):
        means, farthest_point = _cluster_means(df, features, centroids)
        if len(means) < k and farthest_point is not None:
            centroids = [*(centroids[cluster - 1] for cluster in means), farthest_point]
            continue
        order = sorted(
            means, key=lambda cluster: [round(x, _DIGITS) for x in means[cluster]]
        )
        centroids = [centroids[cluster - 1] for cluster in order]
        updated = [means[cluster] for cluster in order]
        is_stable = nearest_centroid(features, centroids) == nearest_centroid(
            features, updated
        )
        if df.agg(avg(is_stable.cast("double"))).first()[0] >= min_stable_ratio:
            return centroids
        centroids = updated
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of each row's nearest centroid. Ties go to the lowest index."""
    if not centroids:
        return lit(None).cast("int")
    distances = _squared_distances(features, centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    return array(
        *(
            sum((col(name) - x) ** 2 for name, x in zip(features, centroid))
            for centroid in centroids
        )
    )


def _cluster_means(
    df: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> tuple[dict[int, Point], Point | None]:
    """Return the mean of each non-empty cluster and the point farthest from its centroid.

    The farthest point is None if every point coincides with its centroid.
    """
    squared_distance = array_min(_squared_distances(features, centroids))
    cluster_stats = (
        df.groupBy(nearest_centroid(features, centroids).alias("cluster"))
        .agg(
            array(*(avg(name) for name in features)).alias("mean"),
            F.max(array(squared_distance, *features)).alias("outlier"),
        )
        .collect()
    )
    max_squared_distance, *farthest_point = max(row.outlier for row in cluster_stats)
    means = {row.cluster: tuple(row.mean) for row in cluster_stats}
    return means, (
        tuple(farthest_point) if round(max_squared_distance**0.5, _DIGITS) else None
    )
