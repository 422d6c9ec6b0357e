"""K-means clustering of incident locations (MLlib).

Features are latitude, longitude and month, unscaled, with Euclidean distance;
with the month unscaled it dominates the distances, so clusters group months
more than places. Scaling and the feature list are parameters.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage

K = 3
MAX_ROUNDS = 20
SEED = 6
CLUSTER_FEATURES = ("lat", "lon", "month")


def fit_clusters(rows: DataFrame, k: int = K, max_rounds: int = MAX_ROUNDS, seed: int = SEED,
                 features: tuple[str, ...] = CLUSTER_FEATURES) -> tuple[KMeansModel, DataFrame]:
    """Fit k-means on ``features`` and label each row with its nearest centre.

    ``tol=0`` lets the rounds stop only when no centre moves, so a converged
    model's centres are exactly the means of their rows.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="loc").transform(rows)
    assembled = cut_lineage(assembled)
    model = KMeans(k=k, maxIter=max_rounds, seed=seed, tol=0.0, featuresCol="loc",
                   predictionCol="cluster").fit(assembled)
    labelled = model.transform(assembled).withColumn("cluster", F.col("cluster").cast("int"))
    return model, labelled


def centres(model: KMeansModel, labelled: DataFrame, features: tuple[str, ...] = CLUSTER_FEATURES) -> DataFrame:
    """One row per cluster: centre coordinates and the number of rows assigned."""
    spark = labelled.sparkSession
    rows = [(i, *[float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    schema = "cluster int, " + ", ".join(f"{f} double" for f in features)
    table = spark.createDataFrame(rows, schema)
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return table.join(sizes, "cluster", "left").withColumn("size", F.coalesce("size", F.lit(0)))
