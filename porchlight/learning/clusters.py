"""Cluster the listings in the search collection by embedding similarity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.functions.ids import fingerprint
from porchlight.learning.features import normalized_features
from porchlight.sources.batches import BatchDataset
from porchlight.sources.workspace import materialize

NUM_CLUSTERS = 16
MAX_CLUSTERS = 10_000
# K-means converges once no center moves farther than this; the input vectors are L2-normalized.
_CONVERGENCE_TOLERANCE = 0.01


def cluster_entries(
    entries: DataFrame, location: str, num_clusters: int = NUM_CLUSTERS, seed: int = 7
) -> DataFrame:
    """Run k-means on the normalized embeddings, and write ``centers`` and ``entries`` under ``location``.

    Returns the stored entries, partitioned by ``cluster_id``, with the ``cluster_size`` and each entry's
    ``squared_distance`` to its cluster centroid.
    """
    if num_clusters > MAX_CLUSTERS:
        raise ValueError(
            f"centers are broadcast, so there can be at most {MAX_CLUSTERS}"
        )
    spark = entries.sparkSession
    assignments = _assign_clusters(
        materialize(entries.select("*", normalized_features(F.col("embedding")))),
        num_clusters,
        seed,
    )
    means = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("center"),
    )
    centers = BatchDataset(spark, f"{location}/centers").store(means)
    squared_diffs = F.zip_with(
        vector_to_array("features"),
        "center",
        lambda value, mean: (value - mean) * (value - mean),
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    with_distance = assignments.join(F.broadcast(centers), "cluster_id").withColumn(
        "squared_distance", squared_distance
    )
    rebalanced = with_distance.drop("features", "center").hint(
        "rebalance", "cluster_id"
    )
    return BatchDataset(spark, f"{location}/entries", ["cluster_id"]).store(rebalanced)


def _assign_clusters(df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_id``, fitting k-means on the distinct vectors weighted by frequency."""
    grouped = df.groupBy(fingerprint(vector_to_array("features")).alias("key"))
    points = materialize(
        grouped.agg(F.first("features").alias("features"), F.count("*").alias("copies"))
    )
    num_points = points.count()
    if min(num_points, num_clusters) < 2:
        return df.withColumn("cluster_id", F.lit(0))
    # Use random initialization: on small inputs the default can produce fewer than k centers, which makes KMeans fail.
    kmeans = KMeans(
        k=min(num_points, num_clusters),
        initMode="random",
        weightCol="copies",
        tol=_CONVERGENCE_TOLERANCE,
        seed=seed,
    )
    return kmeans.setPredictionCol("cluster_id").fit(points).transform(df)
