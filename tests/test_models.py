"""Models recover planted structure; closed forms agree with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from custlens.plans.churn import fit_trees, held_out_predictions
from custlens.plans.forecast import FEATURES, fit_forecast, forecast_residuals
from custlens.plans.segments import Z_FEATURES, kmeans_segments, principal_components, standardize


def test_standardize_population_and_constant(spark):
    rows = [(f"c{i}", float(v), 1.0, 2.0, 3.0, 5) for i, v in enumerate([1, 2, 3, 10])]
    prof = spark.createDataFrame(rows, "customer_id string, mean double, median double, max double, min double, "
                                       "membership_period int")
    z = {r.customer_id: r for r in standardize(prof).collect()}
    assert abs(z["c0"].z_mean - (-0.848528)) < 1e-6 and z["c0"].z_median == 0.0


def test_kmeans_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0, 0, 0, 0], [5, 5, 0, 0, 0], [0, 5, 5, 0, 0], [0, 0, 0, 5, 5]], float)
    pts = np.vstack([c + rng.normal(0, 0.5, (40, 5)) for c in centres])
    z = spark.createDataFrame([(f"m{i}", *map(float, p)) for i, p in enumerate(pts)],
                              ["customer_id"] + Z_FEATURES)
    seg, cents = kmeans_segments(z, 4, 0)
    rows = seg.join(z, "customer_id").collect()
    lab = np.array([r.cluster for r in rows])
    x = np.array([[r[c] for c in Z_FEATURES] for r in rows])
    assert sorted(set(lab)) == [0, 1, 2, 3]
    means = np.array([x[lab == k].mean(axis=0) for k in range(4)])
    assert np.allclose(means, np.array(cents), atol=1e-9)
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-9)
    assert list(means[:, 0]) == sorted(means[:, 0])
    seg2, _ = kmeans_segments(z.repartition(3), 4, 0)
    assert sorted(map(tuple, seg.collect())) == sorted(map(tuple, seg2.collect()))


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))
    x = (x - x.mean(0)) / x.std(0)
    z = spark.createDataFrame([(f"m{i}", *map(float, r)) for i, r in enumerate(x)], ["customer_id"] + Z_FEATURES)
    v = principal_components(z)
    w, vecs = np.linalg.eigh(np.cov(x.T))
    for j, col in enumerate([vecs[:, -1], vecs[:, -2]]):
        col = col if col[np.argmax(np.abs(col))] > 0 else -col
        assert np.allclose(v[j], col, atol=1e-6)


def test_linear_fit_matches_lstsq(spark):
    rng = np.random.default_rng(2)
    n = 400
    x = rng.integers(0, 12, size=(n, 7)).astype(float)
    y = np.round(1.5 + x @ np.array([0.3, 0.2, 0.1, 0.05, 0.05, 0.02, 0.01]) + rng.normal(0, 0.3, n))
    rows = [(f"2019{(i % 12) + 1:02d}", f"c{i}", int(y[i]), *[int(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, ["month", "customer_id", "count_pred"] + FEATURES)
    model, report, split = fit_forecast(df, 7)
    train = split.where("split = 'train'").select(*FEATURES, "count_pred").toPandas().to_numpy(float)
    a = np.hstack([train[:, :7], np.ones((len(train), 1))])
    coef, *_ = np.linalg.lstsq(a, train[:, 7], rcond=None)
    got = {r.term: r.value for r in report.collect()}
    assert np.allclose([got[f] for f in FEATURES] + [got["intercept"]], coef, atol=1e-6)
    assert split.where("split = 'test'").count() == 100
    assert 0.5 < got["r2_train"] <= 1 and got["r2_test"] > 0.3
    res = forecast_residuals(model, split).toPandas()
    assert len(res) == 100 and np.allclose(res.error, res.predicted - res.actual)
    sse = float((res.error ** 2).sum())
    sst = float(((res.actual - res.actual.mean()) ** 2).sum())
    assert abs((1 - sse / sst) - got["r2_test"]) < 1e-9


def test_tree_recovers_planted_rule(spark):
    rng = np.random.default_rng(3)
    feats = ["count_1", "routine_flg", "period"]
    rows = []
    for i in range(600):
        c1, rf, p = int(rng.integers(0, 12)), int(rng.integers(0, 2)), int(rng.integers(0, 40))
        label = int(c1 < 4 and rf == 0)
        rows.append((f"c{i}", label, c1, rf, p, "test" if i % 4 == 0 else "train"))
    df = spark.createDataFrame(rows, ["customer_id", "is_deleted"] + feats + ["split"])
    models, acc = fit_trees(df, feats)
    got = {(r.model, r.split): r.accuracy for r in acc.collect()}
    assert got[("depth_5", "test")] > 0.95 and got[("unlimited", "train")] == 1.0
    preds = held_out_predictions(models, df.withColumn("month", F.lit("201901")), feats).toPandas()
    assert len(preds) == 150
    for name in models:
        assert abs((preds.actual == preds[f"pred_{name}"]).mean() - got[(name, "test")]) < 1e-12
    imp = models["depth_5"].featureImportances.toArray()
    assert abs(sum(imp) - 1) < 1e-9 and imp[2] < 0.05


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    z = spark.createDataFrame([(f"m{i}", *[float(i % 2)] * 5) for i in range(9)], ["customer_id"] + Z_FEATURES)
    seg, centres = kmeans_segments(z, 4, 0)
    assert len(centres) == 2 and {(int(r.customer_id[1:]) % 2, r.cluster) for r in seg.collect()} == {(0, 0), (1, 1)}
