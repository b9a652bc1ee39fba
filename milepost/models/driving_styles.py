"""Cluster vehicles by driving style."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.predicates import has_plausible_speed, in_travel_lane
from milepost.models.features import feature_array, with_feature_vectors, linear_score
from milepost.sources.scratch import materialize

FEATURE_COLUMNS = ("mean_spd", "sd_spd", "mean_lane")


def cluster_styles(
    reports: DataFrame, n_styles: int = 4, min_reports: int = 10, seed: int = 0
) -> DataFrame:
    """Return the features and ``style_no`` cluster of each vehicle with at least ``min_reports`` valid reports.

    Mean speed, speed standard deviation and mean lane are standardised to weight them equally, then clustered
    with k-means. Clusters are numbered from 0 in ascending order of speed.
    """
    vehicles = materialize(
        reports.filter(in_travel_lane() & has_plausible_speed())
        .groupBy("vid")
        .agg(
            F.avg("spd").alias("mean_spd"),
            F.stddev_pop("spd").alias("sd_spd"),
            F.avg("lane").alias("mean_lane"),
            F.count("*").alias("n_reports"),
        )
        .filter(F.col("n_reports") >= min_reports)
    )
    means, stddevs = vehicles.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    if not any(stddevs):
        return vehicles.select("vid", *FEATURE_COLUMNS, F.lit(0).alias("style_no"))

    standardised = (
        (F.col(name) - mean) / (stddev or 1)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    )
    examples = vehicles.withColumn("features", feature_array(*standardised))
    model = KMeans(k=n_styles, maxIter=100, tol=1e-2, seed=seed).fit(
        with_feature_vectors(examples)
    )

    # Only the linear part of the squared distance varies between centroids, so the quadratic term is omitted.
    centroids = sorted(model.clusterCenters(), key=tuple)
    distances = F.array(
        *(linear_score(-2 * centroid, centroid @ centroid) for centroid in centroids)
    )
    style_no = F.array_position(distances, F.array_min(distances)).cast("int") - 1
    return examples.select("vid", *FEATURE_COLUMNS, style_no.alias("style_no"))
