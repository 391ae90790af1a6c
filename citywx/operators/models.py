"""Models of the daily incident count against the day's weather, and
community clusters by category mix.

The least-squares fit needs only the cross-products of the features, which
one aggregate computes in a single distributed pass; the small normal
equations are then solved locally.  The Poisson model and the clusters use
Spark ML's estimators, which iterate distributed passes themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.schemas import CATEGORY_COUNT_COLUMNS

LINEAR_FEATURES = ("mean_temperature", "mean_wind_speed", "rain", "snow", "fog", "thunder")
POISSON_FEATURES = ("mean_temperature", "rain", "snow")


def least_squares(rows: DataFrame, label: str, features: tuple[str, ...]) -> DataFrame:
    """Ordinary least squares with an intercept, no regularisation.

    Returns (term, coefficient) for 'intercept' and each feature, in order.
    The normal equations are assembled from sums of products; the
    pseudo-inverse gives the minimum-norm solution if features are collinear.
    """
    cols = ["_one"] + list(features)
    x = rows.select(F.lit(1.0).alias("_one"), *[F.col(f).cast("double").alias(f) for f in features],
                    F.col(label).cast("double").alias("_y"))
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    sums += [F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    r = x.agg(*sums).first()
    k = len(cols)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = r[f"xx_{i}_{j}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
    xty = np.array([r[f"xy_{i}"] or 0.0 for i in range(k)])
    beta = np.linalg.pinv(xtx) @ xty
    spark = rows.sparkSession
    terms = ["intercept"] + list(features)
    return spark.createDataFrame([(t, float(b)) for t, b in zip(terms, beta)], "term string, coefficient double")


def poisson_regression(rows: DataFrame, label: str, features: tuple[str, ...],
                       max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Poisson regression with log link and intercept, fit by iteratively
    reweighted least squares (Spark ML), no regularisation."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        rows.select(F.col(label).cast("double").alias("_label"),
                    *[F.col(f).cast("double").alias(f) for f in features]))
    model = GeneralizedLinearRegression(
        family="poisson", link="log", featuresCol="_features", labelCol="_label",
        maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True,
    ).fit(assembled)
    terms = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return rows.sparkSession.createDataFrame(terms, "term string, coefficient double")


def category_mix(view: DataFrame) -> DataFrame:
    """Per community: share of each category over all its years."""
    totals = view.groupBy("community").agg(
        F.sum("crime_count").alias("crime_count"), *[F.sum(c).alias(c) for c in CATEGORY_COUNT_COLUMNS])
    return totals.select(
        "community", F.col("crime_count").cast("long"),
        *[(F.col(c) / F.col("crime_count")).alias(c.replace("num_", "share_")) for c in CATEGORY_COUNT_COLUMNS],
    )


def community_clusters(view: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster communities by category mix with k-means.

    Output: community, cluster, crime_count and the eight shares.
    """
    mix = category_mix(view).filter(F.col("crime_count") > 0)
    share_cols = [c.replace("num_", "share_") for c in CATEGORY_COUNT_COLUMNS]
    data = VectorAssembler(inputCols=share_cols, outputCol="_features").transform(mix)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(data)
    return model.transform(data).select(
        "community", F.col("cluster").cast("int"), "crime_count", *share_cols)
