"""Find peer companies by profitability rather than by exchange segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, lit, struct

from balancete.models.vectors import build_feature_array, with_feature_vector
from balancete.operators.analysis import get_latest_indicators
from balancete.operators.neighbours import (
    euclidean_distance_sql,
    find_nearest_neighbours,
)
from balancete.operators.store import filter_by_companies
from balancete.sources.scratch import materialize

PROFILE_COLUMNS = ("margem_ebit", "margem_liquida", "roic", "roa")


def build_profitability_profiles(
    companies: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each stored company's latest margins and returns, clipped to [-1, 1]. Incomplete profiles are dropped."""
    profiles = filter_by_companies(get_latest_indicators(indicators), companies).dropna(
        subset=PROFILE_COLUMNS
    )
    return profiles.selectExpr(
        "id_empresa",
        *(
            f"least(greatest({column}, -1d), 1d) AS {column}"
            for column in PROFILE_COLUMNS
        ),
    )


def find_nearest_peers(profiles: DataFrame, n_peers: int = 5) -> DataFrame:
    """Return the ``n_peers`` other companies most similar to each company, nearest first."""
    return find_nearest_neighbours(profiles, "id_empresa", PROFILE_COLUMNS, n_peers)


def cluster_peers(profiles: DataFrame, n_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Cluster profiles with k-means and return each company's cluster id, cluster size and distance to the centroid."""
    points = with_feature_vector(
        materialize(profiles, "profiles").select(
            "*", build_feature_array(PROFILE_COLUMNS)
        )
    )
    if points.isEmpty():
        assignments = points.withColumn("cluster_id", lit(0))
    else:
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
        ).fit(points)
        assignments = model.transform(points)
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        struct(*(avg(column).alias(column) for column in PROFILE_COLUMNS)).alias(
            "mean"
        ),
    )
    # The centroids table has one row per cluster, so it is small enough to broadcast.
    return assignments.join(broadcast(centroids), "cluster_id").selectExpr(
        "id_empresa",
        "cluster_id",
        "cluster_size",
        f"{euclidean_distance_sql('mean', PROFILE_COLUMNS)} AS distance",
    )
