"""Pictures on their way from fetch to training set, and models chosen and applied on the way."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aviary.functions import imaging
from aviary.operators import models as mo
from aviary.operators import raw_images as raw
from aviary.operators import takedowns as td
from aviary.operators import training_set as ts
from aviary.plans import feature_jobs, picture_jobs
from aviary.sources.tables import read_table


def test_stored_pictures_are_the_logged_ones(spark, sf001, tmp_path):
    log = picture_jobs.collect_class_images(spark, sf001, str(tmp_path / "a")).collect()
    files = {str(p.relative_to(tmp_path / "a/images")): p for p in (tmp_path / "a/images").rglob("*.jpg")}
    stored = {r.file_name: r for r in log if r.status == "stored"}
    assert stored and set(files) == set(stored)
    for name, r in stored.items():
        body = files[name].read_bytes()
        assert (len(body), hashlib.md5(body).hexdigest()) == (r.length, r.md5)
    assert set(picture_jobs.collect_class_images(spark, sf001, str(tmp_path / "a")).collect()) == set(log)
    again = spark.read.parquet(str(tmp_path / "a/log"))
    ts.store_pictures(again, read_table(spark, sf001, "url_fetches"), str(tmp_path / "a/images"))
    assert {p for p in (tmp_path / "a/images").rglob("*") if p.is_file() and p.suffix == ".jpg"} == set(files.values())


def test_training_set_is_written(spark, sf001, tmp_path):
    examples = picture_jobs.build_training_set(spark, sf001)
    ts.write_training_set(examples, str(tmp_path / "used"), str(tmp_path / "dropped"))
    used, dropped = spark.read.parquet(str(tmp_path / "used")), spark.read.parquet(str(tmp_path / "dropped"))
    assert used.count() + dropped.count() == examples.count() and used.filter("label IS NULL").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_purged_tables_keep_all_other_rows(spark, request, tmp_path, which):
    base = request.getfixturevalue(which)
    counts = picture_jobs.purge_removed_photos(spark, base, str(tmp_path / "out"))
    gone = counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in td.PHOTO_OF]).first()
    for name in td.PHOTO_OF:
        before, after = read_table(spark, base, name), read_table(spark, str(tmp_path / "out/tables"), name)
        assert after.schema == before.schema and before.count() - after.count() == gone[name], name
        assert after.exceptAll(before).count() == 0


def test_fetched_pictures_are_scored_as_by_numpy(spark, sf001):
    """The PNG pictures, read by the library's own decoder, give the same probabilities."""
    fetches = {}
    for r in read_table(spark, sf001, "url_fetches").orderBy("fetched_at", "fetch_id").collect():
        if r.status == 200 and r.content:
            fetches[r.url] = bytes(r.content)
    rows = picture_jobs.predict_image_files(spark, sf001).collect()
    assert sorted((r.url, r.method) for r in rows) == sorted((u, m) for u in fetches for m in (1, 2))
    saved = read_table(spark, sf001, "saved_models")
    models = {1: mo.newest_model(saved, 23_040), 2: mo.newest_model(saved, 64)}
    checked = 0
    for r in rows:
        assert (r.error is None) == (r.probability is not None) == (r.answer is not None)
        if fetches[r.url][:4] == b"\x89PNG":
            picture = imaging.decode(fetches[r.url])
            x = imaging.resize_antialias(picture, 96, 80).reshape(-1) if r.method == 1 else imaging.colour_histogram(picture)
            weights, intercept, threshold = models[r.method]
            p = 1 / (1 + math.exp(-(np.dot(weights, x) + intercept)))
            assert r.probability == pytest.approx(p, rel=0.01) and r.answer == ("IT'S A BIRD!" if p > threshold else "IT'S A PARK!")
            checked += 1
        elif fetches[r.url][:3] != b"\xff\xd8\xff":
            assert r.error
    assert checked


def test_scoring_refuses_unfit_models(spark, tmp_path):
    with pytest.raises(ValueError, match="features"):
        raw.score_files(spark, str(tmp_path), {1: ([0.0] * 64, 0.0, 0.5)})
    with pytest.raises(ValueError, match="unknown"):
        raw.score_files(spark, str(tmp_path), {3: None})
    assert raw.score_files(spark, str(tmp_path), {1: None}).count() == 0


def test_cross_validation_matches_numpy(spark, sf001):
    train = [r for r in feature_jobs.split_rows(spark, sf001).collect() if r.split == "train"]
    fold = np.array([int(hashlib.md5(f"42:{r.key}".encode()).hexdigest()[:8], 16) % 5 for r in train])
    x, y = np.array([r.features for r in train]), np.array([r.label for r in train])
    want = {}
    for k in range(5):
        w = np.zeros(64)
        for t in range(1, 101):
            own = fold != k
            w = w - (x[own].T @ (1 / (1 + np.exp(-x[own] @ w)) - y[own])) / own.sum() / math.sqrt(t)
            if t in (1, 10, 100):
                m = x[fold == k] @ w
                want[t, k] = (own.sum(), (~own).sum(), ((m > 0) == (y[~own] == 1)).mean(), np.log1p(np.exp(np.where(y[~own] == 1, -m, m))).mean())
    best = min((np.mean([v[3] for (t, _), v in want.items() if t == steps]), steps) for steps in (1, 10, 100))[1]
    rows = feature_jobs.cross_validate_steps(spark, sf001).collect()
    assert {(r.steps, r.fold) for r in rows} == set(want)
    for r in rows:
        assert (r.fit_rows, r.fold_rows, r.accuracy, r.log_loss) == pytest.approx(want[r.steps, r.fold], rel=1e-9)
        assert r.chosen == (r.steps == best)


def test_descent_of_one_class_and_of_no_rows(spark):
    rows = spark.createDataFrame([([1.0, 2.0], 1.0), ([0.5, 0.0], 1.0)], "features array<double>, label double")
    assert mo.fit_logistic_gd(rows, steps=1, width=2) == [0.375, 0.5]
    assert mo.fit_logistic_gd(rows.limit(0), steps=2, width=2) == [0.0, 0.0]


def test_licensed_pictures_have_credits(spark, sf001, tmp_path):
    rows = picture_jobs.credit_licensed_images(spark, sf001, str(tmp_path / "out")).collect()
    files = {str(p.relative_to(tmp_path / "out/images")) for p in (tmp_path / "out/images").rglob("*.jpg")}
    assert files == {r.file_name for r in rows if r.allowed} == {r.file_name for r in spark.read.parquet(str(tmp_path / "out/credits")).collect()}
    assert 0 < len(files) < len(rows)
