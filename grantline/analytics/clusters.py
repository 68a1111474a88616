"""Clustering of communes by the distribution of their funding across themes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.analytics.measures import sum_amounts
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import plain_sum
from grantline.schema import COMMUNE_CODE
from grantline.sources.folders import materialise


def cluster_communes(df: DataFrame, n_clusters: int = 6, seed: int = 1) -> DataFrame:
    """Run k-means on theme shares and return each commune's cluster and distance to the centroid."""
    rows = (
        nullify_nan_markers(df, COMMUNE_CODE, "thematique", "total_autorise")
        .dropna()
        .filter("total_autorise > 0")
    )
    theme_totals = materialise(
        rows.groupBy(COMMUNE_CODE, "thematique").agg(
            *sum_amounts("authorised", add=plain_sum)
        )
    )
    theme_indexer = StringIndexer(
        inputCol="thematique", outputCol="axis", stringOrderType="alphabetAsc"
    ).fit(theme_totals)
    if not theme_indexer.labels:
        return theme_totals.selectExpr(
            COMMUNE_CODE, "authorised", "0 AS cluster", "0D AS distance"
        )

    amount_by_theme = F.map_from_entries(
        F.collect_list(F.struct(F.col("axis").cast("int"), "authorised"))
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(len(theme_indexer.labels) - 1)),
        lambda index: F.coalesce(
            F.try_element_at("by_axis", index) / F.col("authorised"), F.lit(0.0)
        ),
    )
    profiles = materialise(
        theme_indexer.transform(theme_totals)
        .groupBy(COMMUNE_CODE)
        .agg(F.sum("authorised").alias("authorised"), amount_by_theme.alias("by_axis"))
        .select(COMMUNE_CODE, "authorised", shares.alias("profile"))
    ).withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        predictionCol="cluster", k=n_clusters, seed=seed, maxIter=100, tol=1e-3
    )
    assignments = kmeans.fit(profiles).transform(profiles)

    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    centroids = F.broadcast(assignments.groupBy("cluster").agg(centroid))
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b))"
    )
    with_centroids = assignments.join(centroids, "cluster")
    return with_centroids.select(
        COMMUNE_CODE, "authorised", "cluster", distance.alias("distance")
    )
