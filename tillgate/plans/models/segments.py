"""Customer segmentation by purchase frequency and average price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, ln

from tillgate.operators.clustering import fit_centroids, nearest_centroid
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

_FEATURES = ("activity", "price_level")


def build_customer_features(fact: DataFrame) -> DataFrame:
    """Return the log row count and log mean price for each non-null ``user_id``."""
    return (
        fact.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(ln(count("*")).alias("activity"), ln(avg("price")).alias("price_level"))
    )


def assign_segments(features_df: DataFrame, segments: int = 5) -> DataFrame:
    """Add a ``segment``, numbered from least to most active. Scans ``features_df`` repeatedly."""
    centroids = fit_centroids(features_df, _FEATURES, segments)
    return features_df.withColumn("segment", nearest_centroid(_FEATURES, centroids))


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments, and store each segment's centroid and size."""
    folder = OutputFolder(spark, output)
    fact = read_table(spark, data_dir, "stored_fact")
    customers = assign_segments(
        folder.replace("buying_habits", build_customer_features(fact)), segments
    )
    centroids = customers.groupBy("segment").agg(
        *(avg(name).alias(name) for name in _FEATURES), count("*").alias("customers")
    )
    folder.replace("models/segment_centres", centroids)
    return customers
