"""Cluster similar symbols into segments so that top performers can be compared with their peers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, log1p, stddev_pop

from tickwin.operators.ticks import filter_positive_price_ticks
from tickwin.sources.tables import read_tick_history
from tickwin.workspace import cached, materialize

FEATURE_COLUMNS = ("activity", "trade_size", "volatility")

# A feature whose relative standard deviation is below this varies only by rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def compute_symbol_features(ticks: DataFrame, min_ticks: int = 10) -> DataFrame:
    """Compute activity, trade size and volatility features for each symbol.

    Expects the output of ``filter_positive_price_ticks``.
    """
    return (
        ticks.groupBy("symbol")
        .agg(
            count("*").alias("ticks"),
            log1p(avg(col("close") * F.abs("volume"))).alias("trade_size"),
            avg(F.abs(log(col("close") / col("open")))).alias("volatility"),
        )
        .filter(col("ticks") >= min_ticks)
        .select("symbol", log("ticks").alias("activity"), "trade_size", "volatility")
    )


def segment_symbols(
    features: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised features.

    K-means can converge to a poor local optimum, so the lowest-cost of several seeded runs is used.
    """
    features = materialize(features, "traits")
    feature_stats = features.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if mean is not None and stddev > _CONSTANT_FEATURE_TOLERANCE * abs(mean)
    ]
    if not standardised:
        return features.withColumn("segment", lit(0))

    training_data = features.withColumn(
        "features", array_to_vector(array(*standardised))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
            training_data
        )

    with cached(training_data):
        best_model = min(
            map(fit_kmeans, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(training_data).drop("features")


def learn_symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by activity, trade size and volatility."""
    return segment_symbols(
        compute_symbol_features(
            filter_positive_price_ticks(read_tick_history(spark, data_dir))
        )
    )
