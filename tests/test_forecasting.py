"""Evaluate forecasts on a holdout year and check that its data does not leak into the predictions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from fundkeel.forecasting import queries
from fundkeel.forecasting.shapes import CURVE_COLUMNS, cluster_jcurves
from tests.books import parse_date_key, flow, read_rows, write_raw_tables
from tests.comparison import assert_same_rows
from tests.duck import expected


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_rows_through_year(raw_path, table, date_column, year) -> list[dict]:
    """Return the table's rows dated up to the end of ``year``, in reverse order."""
    rows = [
        row
        for row in read_rows(raw_path, table)
        if (parse_date_key(row[date_column]) or dt.date.max).year <= year
    ]
    return rows[::-1]


def test_call_forecast_beats_prior_year_and_mean_baselines(spark, large_books):
    shares = queries.capital_call_forecast(spark, large_books).toPandas()
    mse = ((shares.predicted_share - shares.actual_share) ** 2).mean()
    assert mse < 0.8 * ((shares.previous_share - shares.actual_share) ** 2).mean()
    assert mse < 0.8 * shares.actual_share.var(ddof=0)


def test_call_forecast_covers_every_fund_with_actual_shares(spark, books):
    forecast_df = queries.capital_call_forecast(spark, books)
    assert_same_rows(
        forecast_df.drop("predicted_share"), expected(books, "called_shares")
    )
    assert all(0 <= row.predicted_share < np.inf for row in forecast_df.collect())


def test_call_forecast_has_no_leakage_from_holdout_year(spark, medium_books, tmp_path):
    truncated_path = write_raw_tables(
        tmp_path,
        funds=[fund | {"status": None} for fund in read_rows(medium_books, "funds")],
        cashflows=read_rows_through_year(medium_books, "cashflows", "date_key", 2024),
        fund_navs=read_rows_through_year(
            medium_books, "fund_navs", "valuation_date_key", 2024
        ),
    )
    with_holdout, without_holdout = (
        sorted(
            queries.capital_call_forecast(spark, raw_path)
            .select("fund_id", "predicted_share")
            .collect()
        )
        for raw_path in (medium_books, truncated_path)
    )
    assert with_holdout == without_holdout


def test_exit_forecast_has_high_auc_and_is_calibrated(spark, large_books):
    assets = queries.asset_exit_forecast(spark, large_books).toPandas()
    assert roc_auc(assets.exit_probability, assets.exited) > 0.8
    assert assets.exit_probability.mean() == pytest.approx(
        assets.exited.mean(), abs=0.05
    )


def test_exit_forecast_covers_every_held_asset(spark, books):
    forecast_df = queries.asset_exit_forecast(spark, books)
    assert_same_rows(
        forecast_df.drop("exit_probability"), expected(books, "assets_held_at_cutoff")
    )
    assert all(0 <= row.exit_probability <= 1 for row in forecast_df.collect())


def test_exit_forecast_has_no_leakage_from_after_cutoff(spark, medium_books, tmp_path):
    assets = read_rows_through_year(
        medium_books, "asset_master", "entry_date_key", 2023
    )
    for asset in assets:
        asset["realization_status"] = None
        if (parse_date_key(asset["exit_date_key"]) or dt.date.min).year > 2023:
            asset["exit_date_key"] = asset["exit_date_serial"] = None
    truncated_path = write_raw_tables(
        tmp_path,
        funds=[fund | {"status": None} for fund in read_rows(medium_books, "funds")],
        asset_master=assets,
        asset_snapshots=read_rows_through_year(
            medium_books, "asset_snapshots", "valuation_date_key", 2023
        ),
    )
    with_holdout, without_holdout = (
        sorted(
            queries.asset_exit_forecast(spark, raw_path)
            .select("asset_id", "exit_probability")
            .collect()
        )
        for raw_path in (medium_books, truncated_path)
    )
    assert with_holdout == without_holdout


def test_exit_forecast_learns_from_rarest_asset_type(spark, tmp_path):
    def make_assets(type_id: int, count: int, early_exits: int) -> list[dict]:
        exit_keys = [20200601] * early_exits + [20230601] * (count - early_exits)
        exited_assets = [
            {"entry_date_key": 20190601, "exit_date_key": key} for key in exit_keys
        ]
        return [
            asset | {"asset_type": f"type {type_id}"}
            for asset in [*exited_assets, {"entry_date_key": 20230601}]
        ]

    common_assets = [
        asset
        for type_id in range(19)
        for asset in make_assets(type_id, count=30, early_exits=6)
    ]
    raw_path = write_raw_tables(
        tmp_path, asset_master=common_assets + make_assets(19, count=20, early_exits=20)
    )
    *common_rows, rarest_row = (
        queries.asset_exit_forecast(spark, raw_path).orderBy("asset_id").collect()
    )
    assert rarest_row.exit_probability > 0.3 + max(
        row.exit_probability for row in common_rows
    )


def test_forecasts_use_fallback_without_history(spark, tmp_path):
    raw_path = write_raw_tables(
        tmp_path,
        funds=[{"vintage_year": 2024, "fund_size_chf_final_close": 100}],
        cashflows=[flow(20240301, -25)],
        asset_master=[{"entry_date_key": 20230601}],
    )
    assert queries.capital_call_forecast(spark, raw_path).collect() == [
        (1, 0.25, 0.0, 0.25)
    ]
    assert queries.asset_exit_forecast(spark, raw_path).collect() == [
        (1, 213, False, 0.5)
    ]


def test_shape_clusters_are_a_low_inertia_k_means_solution(spark, large_books):
    funds = queries.jcurve_shape_clusters(spark, large_books).toPandas()
    curves = funds[CURVE_COLUMNS].to_numpy()
    centroids = funds.groupby("cluster_id")[CURVE_COLUMNS].mean()
    distances = np.linalg.norm(curves[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert funds.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(funds)), funds.cluster_id - 1]
    )
    assert (funds.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert (funds.distance**2).sum() < 0.7 * ((curves - curves.mean(axis=0)) ** 2).sum()


def test_shape_clusters_include_curve_for_every_mature_fund(spark, books):
    clusters_df = queries.jcurve_shape_clusters(spark, books)
    assert_same_rows(
        clusters_df.drop("cluster_id", "distance"), expected(books, "early_jcurves")
    )


@pytest.mark.parametrize(
    "levels", [[0.0], [0.0, 1e-6, 2e-6, 1e9], [0.0, 0.001, 0.002, 50.0, 1e6]]
)
def test_identical_curves_share_a_cluster_and_no_cluster_is_empty(spark, levels):
    rows = [
        (fund_id, *[level] * len(CURVE_COLUMNS))
        for fund_id, level in enumerate(levels * 3 + levels[:1] * 50)
    ]
    funds = cluster_jcurves(
        spark.createDataFrame(rows, ["fund_id", *CURVE_COLUMNS]), 4
    ).toPandas()
    assert funds.groupby("curve_0").cluster_id.nunique().max() == 1
    assert funds.cluster_id.nunique() == min(4, len(levels))
