"""Model jobs against independent NumPy computations on the same split rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aviary.operators import models as mo
from aviary.plans import feature_jobs


def _arrays(spark, base, split=None):
    df = feature_jobs.split_rows(spark, base)
    if split:
        df = df.filter(F.col("split") == split)
    rows = df.select("features", "label").collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def test_gradient_descent_matches_numpy(spark, sf001):
    x, y = _arrays(spark, sf001, "train")
    w = np.zeros(64)
    for t in range(1, 101):
        w = w - (1 / np.sqrt(t)) * (x.T @ (_sigmoid(x @ w) - y)) / len(y)
    got = [r.weight for r in feature_jobs.train_logistic_gd(spark, sf001).orderBy("pos").collect()]
    assert np.allclose(got, w, rtol=1e-9, atol=1e-12)


def test_one_step_weights(spark, sf001):
    x, y = _arrays(spark, sf001, "train")
    got = [r.weight for r in feature_jobs.model_coefficients(spark, sf001).orderBy("pos").collect()]
    assert np.allclose(got, ((y - 0.5)[:, None] * x).mean(axis=0), atol=1e-12)
    assert got[49] == 0.0 and got[50] == 0.0


def _newton(x, y, penalty, intercept, iters=60):
    xb = np.hstack([x, np.ones((len(x), 1))]) if intercept else x
    theta = np.zeros(xb.shape[1])
    pen = np.full(xb.shape[1], penalty)
    if intercept:
        pen[-1] = 0.0
    for _ in range(iters):
        p = _sigmoid(xb @ theta)
        g = xb.T @ (p - y) + pen * theta
        h = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(pen) + 1e-12 * np.eye(len(theta))
        theta -= np.linalg.solve(h, g)
    return theta


def test_l2_logistic_matches_newton_optimum(spark, sf001):
    x, y = _arrays(spark, sf001, "train")
    theta = _newton(x, y, 1.0, True)
    got = np.array([r.weight for r in feature_jobs.train_logistic_l2(spark, sf001).orderBy("pos").collect()])
    assert len(got) == 65
    assert np.allclose(got, theta, atol=1e-4, rtol=1e-4), np.abs(got - theta).max()


def test_lbfgs_reaches_the_likelihood_optimum(spark):
    # made-up overlapping classes for the test, so a finite optimum exists
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0, 1.5]) + rng.normal(scale=2.0, size=400) > 0).astype(float)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    w, b = mo.fit_logistic_ml(df, fit_intercept=False)
    theta = _newton(x, y, 0.0, False)

    def loss(v):
        z = x @ v
        return np.mean(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z))))

    assert b == 0.0 and loss(np.array(w)) <= 1.0001 * loss(theta)


def test_lbfgs_job_reports_both_splits(spark, sf001):
    rows = {r.split: r for r in feature_jobs.train_logistic_lbfgs(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].accuracy >= 0.8 and rows["train"].log_loss >= 0


def test_pca_projection_matches_numpy(spark, sf001):
    scaled = {(r.file_name, r.line_no): (r.split, np.array(r.scaled)) for r in feature_jobs.standard_scale(spark, sf001).collect()}
    train = np.array([v for s, v in scaled.values() if s == "train"])
    vals, vecs = np.linalg.eigh(np.cov(train, rowvar=False, ddof=1))
    top = vecs[:, np.argsort(vals)[::-1][:10]]
    for j in range(10):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    for r in feature_jobs.pca_project(spark, sf001).collect():
        assert np.allclose(r.pca, scaled[(r.file_name, r.line_no)][1] @ top, atol=1e-6)


def test_scaler_uses_train_rows_only(spark, sf001):
    x, _ = _arrays(spark, sf001, "train")
    sd = x.std(axis=0, ddof=1)
    assert np.allclose(mo.fit_scaler(feature_jobs.split_rows(spark, sf001).filter(F.col("split") == "train")), sd)


def test_pca_pipeline_reloads_and_predicts_the_same(spark, sf001, tmp_path):
    rows = feature_jobs.split_rows(spark, sf001)
    model = mo.fit_pca_model(rows.filter(F.col("split") == "train"))
    model.write().overwrite().save(str(tmp_path / "pca"))
    again = PipelineModel.load(str(tmp_path / "pca"))
    a = mo.score_pipeline(model, rows).select("file_name", "line_no", "prediction").collect()
    b = mo.score_pipeline(again, rows).select("file_name", "line_no", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_saved_linear_model_metadata(spark, tmp_path):
    path = str(tmp_path / "m")
    mo.save_linear_model(spark, path, [0.5] * 64)
    meta = mo.read_model_metadata(spark, path).first()
    assert (meta.numFeatures, meta.numClasses) == (64, 2)
    w, b, t = mo.load_linear_model(spark, path)
    assert w == [0.5] * 64 and b == 0.0 and t == 0.5
    with pytest.raises(ValueError):
        mo.load_linear_model(spark, path, expected_features=23040)


def test_one_class_training_is_refused(spark):
    # made-up single-class rows for the test
    df = spark.createDataFrame([([1.0, 2.0], 1.0), ([0.5, 0.1], 1.0)], "features array<double>, label double")
    with pytest.raises(ValueError):
        mo.fit_logistic_ml(df, fit_intercept=False)
    with pytest.raises(ValueError):
        mo.fit_logistic_l2(df)


def test_training_jobs_save_reloadable_models(spark, sf001, tmp_path):
    feature_jobs.train_logistic_lbfgs(spark, sf001, model_path=str(tmp_path / "lbfgs"))
    meta = mo.read_model_metadata(spark, str(tmp_path / "lbfgs")).first()
    assert (meta.numFeatures, meta.numClasses) == (64, 2)
    w, b, t = mo.load_linear_model(spark, str(tmp_path / "lbfgs"))
    assert len(w) == 64 and b == 0.0 and t == 0.5
    feature_jobs.train_pca_model(spark, sf001, model_path=str(tmp_path / "pca"))
    stages = PipelineModel.load(str(tmp_path / "pca")).stages
    assert [type(s).__name__ for s in stages] == ["StandardScalerModel", "PCAModel", "LogisticRegressionModel"]


def test_gradient_descent_with_empty_partitions(spark):
    # made-up rows for the test; seven of eight tasks get none
    rows = spark.createDataFrame([([1.0, 2.0], 1.0), ([2.0, 1.0], 0.0)], "features array<double>, label double")
    some = rows.repartition(8).filter("label = 1")
    assert np.allclose(mo.descend(some, 2, width=2)[0][:, 0], [0.5, 1.0])
    assert [w.tolist() for w in mo.descend(rows.filter("label = 3"), 2, width=2)] == [[[0.0], [0.0]]] * 2


def test_intervals_match_a_bootstrap(spark, sf001):
    got = {(r.model, r.rival): r for r in feature_jobs.model_score_intervals(spark, sf001).collect()}
    compared = {r.model: r.accuracy for r in feature_jobs.compare_models(spark, sf001).collect()}
    assert len(got) == 10
    for (model, rival), r in got.items():
        assert abs(r.difference - (compared[model] - compared.get(rival, 0))) < 1e-12 and r.low <= r.high
    r = got["gd_100", "none"]
    right = np.arange(r.test_rows) < round(r.difference * r.test_rows)
    means = np.random.default_rng(1).choice(right, (20_000, r.test_rows)).mean(axis=1)
    low, high = np.quantile(means, [0.025, 0.975])
    assert max(abs(r.low - low), abs(r.high - high)) <= (high - low) / 10 + 1 / r.test_rows
    assert {(x.test_rows, x.low) for x in mo.score_intervals(spark.createDataFrame([], "features array<double>, label double"), {"a": lambda d: mo.score(d, [0.0])}).collect()} == {(0, None)}


def test_doubts_come_from_the_other_folds(spark, sf001):
    got = {(r.file_name, r.line_no): r for r in feature_jobs.suspect_labels(spark, sf001).collect()}
    rows = feature_jobs.split_rows(spark, sf001).select("*", F.pmod(feature_jobs.digest_split_value(42, F.col("key")), F.lit(5)).alias("fold")).collect()
    x, y, fold = np.array([r.features for r in rows]), np.array([r.label for r in rows]), np.array([r.fold for r in rows])
    fits = []
    for k in range(5):
        w, other = np.zeros(64), fold != k
        for t in range(1, 101):
            w = w - (1 / np.sqrt(t)) * (x[other].T @ (_sigmoid(x[other] @ w) - y[other])) / other.sum()
        fits.append(w)
    for r, a, label, k in zip(rows, x, y, fold):
        p = _sigmoid(a @ fits[k])
        assert abs(got[r.file_name, r.line_no].doubt - (1 - p if label else p)) < 1e-9


def test_many_features_are_fitted_from_bytes(spark):
    """Packed rows give the weights at which the penalised mean log loss of standardised features has no slope."""
    random = np.random.default_rng(5)
    x = random.integers(0, 256, (300, 12))
    x[:, 3] = 7  # tells nothing
    y = (x[:, 0] + random.integers(0, 200, 300) > 220).astype(float)
    data = [(a.tolist(), float(b), "train" if i < 200 else "test") for i, (a, b) in enumerate(zip(x, y))]
    rows = mo.ByteRows(spark.createDataFrame(data, "features array<int>, label double, split string"), 12)
    try:
        w, b = rows.fit(0.1)
        scored = rows.scored(w, b).collect()
    finally:
        rows.release()
    known, labels = x[:200] / 255, y[:200]
    scale, error = known.std(axis=0, ddof=1), 1 / (1 + np.exp(-(known @ w + b))) - labels
    free = scale > 0
    slope = (known.T @ error / 200)[free] / scale[free] + 0.1 * w[free] * scale[free]
    assert abs(error.mean()) < 5e-3 and np.abs(slope - error.mean() * (known.mean(0)[free] / scale[free])).max() < 5e-3 and w[3] == 0
    assert [r.split for r in scored].count("test") == 100
    assert sorted(r.margin for r in scored) == pytest.approx(sorted((x / 255 @ w + b).tolist()))
