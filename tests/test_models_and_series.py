"""Laws of the feature mart, splits, models, clustering and decomposition,
checked against brute-force pandas/numpy computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.plans import ml, timeseries
from monthwise.sources.tables import Tables


@pytest.fixture(scope="module")
def mart(spark, sf_tiny):
    return ml.feature_mart(spark, sf_tiny).toPandas()


def test_split_is_time_ordered_prefix(spark, sf_tiny, mart):
    split = ml.temporal_split(spark, sf_tiny).toPandas()
    complete = mart.dropna(subset=[ml.TARGET, *ml.FEATURES]).sort_values(["year_month", "area_id"])
    assert len(split) == len(complete)
    ordered = split.sort_values("position")
    assert ordered["position"].tolist() == list(range(len(split)))
    assert list(zip(ordered["year_month"], ordered["area_id"])) == list(
        zip(complete["year_month"], complete["area_id"]))
    cut = math.floor(0.8 * len(split))
    assert (ordered["split"].iloc[:cut] == "train").all() and (ordered["split"].iloc[cut:] == "test").all()


def test_folds_are_contiguous_and_balanced(spark, sf_tiny):
    folds = ml.contiguous_folds(spark, sf_tiny).toPandas()
    split = ml.temporal_split(spark, sf_tiny).toPandas()
    merged = folds.merge(split, on=["area_id", "year_month"]).sort_values("position")
    m = len(merged)
    sizes = merged.groupby("fold").size().tolist()
    q, r = divmod(m, 5)
    assert sizes == [q + 1] * r + [q] * (5 - r)
    assert merged["fold"].is_monotonic_increasing


def test_standardized_profile_has_zero_mean_unit_variance(spark, sf_tiny):
    prof = ml.standardize_profile(spark, sf_tiny).toPandas()
    for c in ml.PROFILE_COLUMNS:
        assert abs(prof[c].mean()) < 1e-9
        assert abs(prof[c].var(ddof=0) - 1) < 1e-9 or prof[c].abs().max() == 0


def test_decomposition_matches_brute_force(spark, sf_small):
    series = timeseries.national_rate_series(spark, sf_small).toPandas().sort_values("year_month")
    out = timeseries.seasonal_decompose(spark, sf_small).toPandas().sort_values("year_month")
    x = series["mean_rate"].to_numpy()
    n = len(x)
    trend = np.full(n, np.nan)
    for t in range(6, n - 6):
        trend[t] = (x[t - 6] / 2 + x[t - 5:t + 6].sum() + x[t + 6] / 2) / 12
    d = x - trend
    phase_means = np.array([np.nanmean(d[p::12]) for p in range(12)])
    seasonal = (phase_means - phase_means.mean())[np.arange(n) % 12]
    np.testing.assert_allclose(out["trend"].to_numpy(dtype=float), trend, rtol=1e-9, equal_nan=True)
    np.testing.assert_allclose(out["seasonal"].to_numpy(dtype=float), seasonal, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(out["resid"].to_numpy(dtype=float), x - trend - seasonal, rtol=1e-9,
                               atol=1e-9, equal_nan=True)


def test_short_series_is_rejected(spark):
    short = spark.createDataFrame([(f"2020-{m:02d}", float(m)) for m in range(1, 13)] +
                                  [(f"2021-{m:02d}", float(m)) for m in range(1, 12)], "year_month string, v double")
    with pytest.raises(ValueError):
        timeseries.additive_decomposition(short, "year_month", "v", 12)


def test_silhouette_matches_brute_force(spark):
    from pyspark.ml.feature import VectorAssembler

    # made-up points: two tight groups, each found for k = 2
    x = np.array([(0.0, 0.0), (0.1, 0.0), (0.0, 0.2), (5.0, 5.0), (5.1, 5.2)])
    labels = np.array([0, 0, 0, 1, 1])
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(x.tolist(), "x double, y double"))
    got = ml.sweep(spark, points, [2]).first()["silhouette"]
    dist = ((x[:, None] - x[None]) ** 2).sum(-1)
    scores = []
    for i, c in enumerate(labels):
        near = dist[i, (labels == c) & (np.arange(len(x)) != i)].mean()
        far = dist[i, labels != c].mean()
        scores.append((far - near) / max(near, far))
    assert abs(got - np.mean(scores)) < 1e-9


def test_sweep_marks_one_best_k(spark, sf_tiny):
    sweep = ml.cluster_count_sweep(spark, sf_tiny).toPandas()
    assert sweep["is_best"].sum() == 1
    assert sweep["silhouette"].between(-1, 1).all()
    best = sweep.loc[sweep["is_best"], "k"].iloc[0]
    assert best == sweep.sort_values(["silhouette", "k"], ascending=[False, True])["k"].iloc[0]


def test_pca_columns_uncorrelated_and_ordered(spark, sf_tiny):
    pcs = ml.pca_projection(spark, sf_tiny).toPandas()
    assert abs(pcs["pc1"].mean()) < 1e-9 and abs(pcs["pc2"].mean()) < 1e-9
    assert abs(np.cov(pcs["pc1"], pcs["pc2"])[0, 1]) < 1e-9
    assert pcs["pc1"].var() >= pcs["pc2"].var() - 1e-12


def test_cluster_statistics_follow_assignment(spark, sf_tiny):
    assigned = ml.area_clusters(spark, sf_tiny).toPandas()
    found = ml.area_cluster_statistics(spark, sf_tiny).toPandas().set_index("cluster")
    profile = ml.area_indicator_profile(spark, sf_tiny).toPandas().merge(assigned[["area_id", "cluster"]], on="area_id")
    assert found["n"].to_dict() == profile.groupby("cluster").size().to_dict()
    for c in ml.PROFILE_COLUMNS:
        groups = profile.groupby("cluster")[c]
        np.testing.assert_allclose(found[f"{c}_mean"].sort_index(), groups.mean(), rtol=1e-9)
        np.testing.assert_allclose(found[f"{c}_std"].sort_index().astype(float), groups.std(), rtol=1e-6, atol=1e-12)


def test_two_areas_form_one_cluster(spark, sf_tiny):
    ids = [r["area_id"] for r in ml.area_indicator_profile(spark, sf_tiny).orderBy("area_id").limit(2).collect()]
    few = Tables(spark, sf_tiny, filters={"area": F.col("area_id").isin(ids)})
    assert sorted((r["area_id"], r["cluster"]) for r in ml.area_clusters(spark, few).collect()) == [(i, 0) for i in ids]
    assert [(r["cluster"], r["n"]) for r in ml.area_cluster_statistics(spark, few).collect()] == [(0, 2)]


def test_regressors_obey_score_laws(spark, sf_tiny):
    rf = ml.train_random_forest(spark, sf_tiny).toPandas().iloc[0]
    gbt = ml.train_gradient_boosting(spark, sf_tiny).toPandas().iloc[0]
    pred = ml.predict_actual_vs_predicted(spark, sf_tiny).toPandas()
    split = ml.temporal_split(spark, sf_tiny).toPandas()
    assert rf["n_test"] == len(pred) == (split["split"] == "test").sum()
    assert rf["n_train"] == (split["split"] == "train").sum()
    for row, col in ((rf, "rf_prediction"), (gbt, "gbt_prediction")):
        err = pred["actual"] - pred[col]
        assert row["rmse"] >= 0 and row["r2"] <= 1
        assert abs(row["rmse"] ** 2 * row["n_test"] - (err ** 2).sum()) < 1e-6 * max(1.0, (err ** 2).sum())
        sst = ((pred["actual"] - pred["actual"].mean()) ** 2).sum()
        assert abs(row["r2"] - (1 - (err ** 2).sum() / sst)) < 1e-9
    mart = ml.feature_mart(spark, sf_tiny).toPandas().merge(split[split.split == "train"], on=["area_id", "year_month"])
    assert pred["rf_prediction"].between(mart[ml.TARGET].min() - 1e-9, mart[ml.TARGET].max() + 1e-9).all()
    imp = ml.feature_importance(spark, sf_tiny).toPandas()
    assert sorted(imp["feature"]) == sorted(ml.FEATURES) and abs(imp["importance"].sum() - 1) < 1e-9
    assert imp["rank"].tolist() == list(range(1, len(ml.FEATURES) + 1))
