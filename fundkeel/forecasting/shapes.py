"""Clustering of funds into peer groups by J-curve shape rather than by strategy label."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import comma_list, fraction, named, total
from fundkeel.sources.files import checkpoint

CURVE_COLUMNS = [f"curve_{age}" for age in range(6)]
MAX_ITERATIONS = 100
MAX_INIT_ATTEMPTS = 5


def build_early_jcurves(
    dim_fund: DataFrame, fact_cashflows: DataFrame, last_vintage: int
) -> DataFrame:
    """Compute cumulative net CHF cash flow as a share of fund size at the end of the vintage year and the next five."""
    size_column = "fund_size_chf_final_close"
    yearly_flows = fact_cashflows.groupBy(
        "fund_id", *named(year="year(cashflow_date)")
    ).agg(*named(net="sum(amount_chf)"))
    curve_exprs = {
        name: fraction(total(f"if(year - {age} <= vintage_year, net, 0)"), size_column)
        for age, name in enumerate(CURVE_COLUMNS)
    }
    funds = dim_fund.filter(
        f"vintage_year <= {int(last_vintage)} AND {size_column} > 0"
    )
    return (
        funds.join(yearly_flows, "fund_id", "left")
        .groupBy("fund_id", size_column)
        .agg(*named(**curve_exprs))
        .drop(size_column)
    )


def _fit_centroids(curves: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means to the curves and return the centroids, sorted by their final value.

    Identical curves are deduplicated and weighted by count. A fit with an empty cluster is retried with another seed.
    """
    features = array_to_vector(F.array(*CURVE_COLUMNS)).alias("features")
    distinct_curves = (
        curves.groupBy(*CURVE_COLUMNS).count().select(features, "count").persist()
    )
    # The block solver fails if initialization finds fewer than k centroids.
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=1e-6,
        solver="row",
    )
    try:
        sample_rows = distinct_curves.take(num_clusters + 1)
        centroids = [row.features for row in sample_rows]
        for seed in range(MAX_INIT_ATTEMPTS if len(sample_rows) > num_clusters else 0):
            model = kmeans.setParams(seed=seed, initSteps=2 + 2 * seed).fit(
                distinct_curves
            )
            centroids = model.clusterCenters()
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                break
    finally:
        distinct_curves.unpersist()
    return sorted(
        ([float(value) for value in centroid] for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )


def _squared_distance(centroid_exprs: list[str]) -> str:
    return " + ".join(
        f"pow({column} - {expr}, 2)"
        for column, expr in zip(CURVE_COLUMNS, centroid_exprs)
    )


def cluster_jcurves(curves: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means ``cluster_id`` and the ``distance`` from the cluster mean to the output of ``build_early_jcurves``.

    Clusters are numbered from 1 in ascending order of their J-curve value after six years.
    """
    curves = checkpoint(curves)
    centroids = _fit_centroids(curves, num_clusters) or [[0.0] * len(CURVE_COLUMNS)]
    centroid_distances = [
        _squared_distance([f"({value!r}D)" for value in centroid])
        for centroid in centroids
    ]
    distance_array = f"array({comma_list(centroid_distances)})"
    assignments = curves.selectExpr(
        "*",
        f"int(array_position({distance_array}, array_min({distance_array}))) AS cluster_id",
    )
    cluster_means = assignments.groupBy("cluster_id").agg(
        *named(**{f"mean_{column}": f"avg({column})" for column in CURVE_COLUMNS})
    )
    distance_expr = (
        f"sqrt({_squared_distance([f'mean_{column}' for column in CURVE_COLUMNS])})"
    )
    # Broadcast the means, which have only one row per cluster.
    with_means = assignments.join(F.broadcast(cluster_means), "cluster_id")
    return with_means.selectExpr(
        "fund_id", *CURVE_COLUMNS, "cluster_id", f"{distance_expr} AS distance"
    )
