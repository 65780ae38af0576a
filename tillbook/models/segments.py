"""K-means segmentation of accounts by cash and cheque usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit, log1p

from tillbook.functions.codes import TXN_TYPES, counts_by_type, is_type
from tillbook.functions.money import total
from tillbook.sources.scratch import materialise

_COUNTS = ("cash_deposits", "cash_withdrawals", "cheque_deposits")

# Training converges when no centroid moves further than this, in log space.
TOLERANCE = 0.005
MAX_ITERATIONS = 100


def summarise_usage(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate valid, positive-amount transactions per account: counts by type, total amount."""
    return (
        log.filter(is_type(*TXN_TYPES) & (col("amount") > 0))
        .groupBy("account_id")
        .agg(*counts_by_type(), total("amount").alias("total_amount"))
        .join(accounts, "account_id", "left_semi")
    )


def segment(usage: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a ``segment`` to each row of ``summarise_usage``, numbered from least to most active.

    The features are an account's three transaction counts and mean amount, all log-transformed.
    """
    usage = materialise(usage, "usage")
    mean_amount = (col("total_amount") / sum(map(col, _COUNTS))).cast("double")
    points = usage.withColumn("point", array(*map(log1p, (*_COUNTS, mean_amount))))
    features = array_to_vector("point").alias("features")
    # Deduplicate points, so that identical ones cannot be picked as several initial centroids.
    weighted = points.groupBy("point").count().select(features, "count")
    if weighted.limit(2).count() < 2:
        return usage.withColumn("segment", lit(0))
    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(weighted)

    activity = [centroid[: len(_COUNTS)].sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment_id = array_position(lit(clusters_by_activity), col("prediction")) - 1
    predictions = model.transform(points.select("*", features))
    return predictions.select(*usage.columns, segment_id.cast("int").alias("segment"))
