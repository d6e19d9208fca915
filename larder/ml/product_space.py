"""K-means clustering and principal component analysis (PCA) of product embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.matrices import to_matrix
from larder.operators.vector_math import (
    distance_to_center,
    compute_moments,
    nearest_center,
    project,
    vector_mean,
)
from larder.plans.embeddings import article_vectors
from larder.schemas import EMBEDDING_SIZE
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint, new_scratch_path

NUM_CLUSTERS = 16
NUM_DIMENSIONS = 16
_SEED = 1


def cluster_vectors(
    vectors: DataFrame, folder: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster (asin, embedding) rows with k-means and write the centers to `folder/centers`."""
    points = checkpoint(vectors)
    assignments = points.withColumn(
        "cluster", nearest_center("embedding", _fit_kmeans(points, clusters))
    )
    # Training may stop before convergence, so recompute the centers from the final assignments.
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"), vector_mean("embedding").alias("center")
    )
    stats_table = store(cluster_stats, f"{folder}/centers").toArrow()
    centers = np.zeros((clusters, EMBEDDING_SIZE))
    sizes = np.zeros(clusters, np.int64)
    centers[stats_table["cluster"]] = to_matrix(stats_table["center"]).reshape(
        -1, EMBEDDING_SIZE
    )
    sizes[stats_table["cluster"]] = stats_table["cluster_size"]
    return assignments.select(
        "asin",
        "cluster",
        F.get(F.lit(sizes), "cluster").alias("cluster_size"),
        distance_to_center("embedding", "cluster", centers).alias("distance"),
    )


def reduce_dimensions(
    vectors: DataFrame, folder: str, dimensions: int = NUM_DIMENSIONS
) -> DataFrame:
    """Apply PCA to (asin, embedding) rows and write the fitted model to `folder/projection`."""
    points = checkpoint(vectors)
    moments = compute_moments(points, "embedding", EMBEDDING_SIZE)
    ascending_components = np.linalg.eigh(moments.covariance).eigenvectors.T
    components = ascending_components[::-1][:dimensions].copy()
    model_table = pa.table(
        {"mean": [moments.mean], "directions": [components.tolist()]}
    )
    store(vectors.sparkSession.createDataFrame(model_table), f"{folder}/projection")
    projected = project("embedding", moments.mean, components).alias("projected")
    return points.select("asin", projected).select("asin", "projected.*")


def cluster_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster, cluster size and distance to the cluster center for each ASIN."""
    vectors = article_vectors(SourceTables(spark, data_dir).encoder_replies)
    return cluster_vectors(vectors, new_scratch_path(spark, "clusters"))


def reduce_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ASIN's embedding reduced to 16 dimensions, along with the residual norm."""
    vectors = article_vectors(SourceTables(spark, data_dir).encoder_replies)
    return reduce_dimensions(vectors, new_scratch_path(spark, "projection"))


def _fit_kmeans(points: DataFrame, clusters: int) -> np.ndarray:
    """Fit k-means and return the cluster centers.

    MLlib fails with fewer than two distinct vectors, so that case returns a single zero center.
    """
    embedding_hash = F.xxhash64("embedding")
    if not points.agg(F.min(embedding_hash) < F.max(embedding_hash)).first()[0]:
        return np.zeros((1, EMBEDDING_SIZE))
    features = points.select(array_to_vector("embedding").alias("features"))
    return np.array(KMeans(k=clusters, seed=_SEED).fit(features).clusterCenters())
