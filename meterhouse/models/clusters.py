"""Cluster organizations by resource usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.models import features
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize_with_metric


def organization_usage_clusters(
    spark: SparkSession, source: Source, clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Run k-means on log1p of eight resource counts. Return each organization's cluster and squared centroid distance."""
    conditions = features.resource_conditions()
    feature_cols = features.count_names(conditions)
    features_df, org_count = materialize_with_metric(
        features.resource_profile(Tables(spark, source), conditions).select(
            "organization_id",
            sum(map(F.col, feature_cols)).alias("resource_rows"),
            *(F.log1p(name).alias(name) for name in feature_cols),
        ),
        F.count("*"),
    )
    if org_count:
        vectors_df = features_df.withColumn(
            "features", array_to_vector(F.array(*feature_cols))
        )
        clustered_df = (
            KMeans(k=clusters, seed=seed, tol=0.01, predictionCol="cluster_id")
            .fit(vectors_df)
            .transform(vectors_df)
        )
    else:
        clustered_df = features_df.withColumn("cluster_id", F.lit(0))
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in feature_cols)
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in feature_cols
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        "organization_id",
        "resource_rows",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )
