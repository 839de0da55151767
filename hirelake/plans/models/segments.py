"""Employer segmentation by vacancy count, pay level and pay disclosure rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log, stddev_pop, struct

from hirelake.functions.pay import positive_income_or_null, mean_income
from hirelake.sources.scratch import materialize

# Maximum acceptable ratio of the within-cluster sum of squares to the total sum of squares.
_MAX_COST_RATIO = 0.45
_MAX_ATTEMPTS = 5


def segment_employers(priced: DataFrame, num_segments: int = 6) -> DataFrame:
    """Profile each employer that states any pay, and assign its ``segment`` using k-means."""
    income = F.col("income")
    profiles = priced.groupBy("employer_id").agg(
        F.count("*").alias("vacancy_count"),
        (F.count(positive_income_or_null(income)) / F.count("*")).alias("paid_share"),
        mean_income(income).alias("avg_income"),
    )
    profiles = materialize(profiles.dropna(), "profiles")
    scaled_features, total_ss = _standardize_features(profiles)
    if not total_ss:
        return profiles.withColumn("segment", lit(0))
    # Deduplicate points and weight them by count to avoid duplicate initial centroids.
    points = profiles.groupBy(scaled_features.alias("position")).count()
    points = points.select(
        array_to_vector(F.col("position")).alias("features"), "count"
    )
    model = _fit_best_kmeans(materialize(points, "points"), num_segments, total_ss)
    featurized = profiles.withColumn("features", array_to_vector(scaled_features))
    return model.transform(featurized).drop("features")


def _standardize_features(profiles: DataFrame) -> tuple[Column, float]:
    """Return features scaled to zero mean and unit variance, and their total sum of squares."""
    features = [log("vacancy_count"), F.col("paid_share"), log("avg_income")]
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in features
    ]
    count, *stats = profiles.agg(F.count("*"), *stat_exprs).first()
    scaled = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, stats)
    ]
    return array(*scaled), count * sum(
        bool(has_variance) for _, _, has_variance in stats
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, total_ss: float
) -> KMeansModel:
    """Return the best k-means fit, retrying on high cost or empty clusters (poor local optima)."""
    attempts = []
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=2 + 2 * seed,
            tol=0.02,
            weightCol="count",
        )
        model = kmeans.setPredictionCol("segment").fit(points)
        num_empty = model.summary.clusterSizes.count(0)
        cost_ratio = model.summary.trainingCost / total_ss
        attempts.append((num_empty, cost_ratio, seed, model))
        if cost_ratio == 0 or (not num_empty and cost_ratio <= _MAX_COST_RATIO):
            break
    return min(attempts)[-1]
