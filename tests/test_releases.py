"""Where the histogram model errs, and which model is released."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aviary.functions import imaging
from aviary.operators import models as mo
from aviary.operators import release
from aviary.operators.breakdown import error_breakdown
from aviary.plans import catalog_jobs, feature_jobs, picture_jobs
from aviary.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_errors_by_facet_match_a_plain_count(spark, request, which):
    base = request.getfixturevalue(which)
    weights = np.array([r.weight for r in feature_jobs.train_logistic_gd(spark, base).orderBy("pos").collect()])
    photos = {f"{r.photo_id}.jpg": r for r in catalog_jobs.load_catalog(spark, base).collect()}
    names = {r.term.strip(" ").lower() for r in read_table(spark, base, "vocab_terms").collect() if r.term and r.list_name in ("birds", "parks")} - {""}
    rows, errors = Counter(), Counter()
    for r in feature_jobs.split_rows(spark, base).filter("split = 'test'").collect():
        photo = photos.get(r.key)
        tags = {t.replace("+", " ").strip(" ").lower() for t in (photo.tags if photo else []) or []}
        values = [("all", None), ("user_id", photo and photo.user_id), ("capture_device", photo and photo.capture_device)]
        for pair in values + [("name", n) for n in tags & names or {None}]:
            rows[pair] += 1
            errors[pair] += (weights @ r.features > 0) != (r.label == 1)
    got = feature_jobs.error_breakdown(spark, base).collect()
    assert len(got) == len(rows) and {(r.facet, r.value): (r.rows, r.errors) for r in got} == {p: (n, errors[p]) for p, n in rows.items()}
    assert all(r.error_rate == r.errors / r.rows for r in got)


def test_no_rows_have_no_errors(spark, sf001):
    none = spark.createDataFrame([], "key string, label double, prediction double")
    assert error_breakdown(none, catalog_jobs.load_catalog(spark, sf001), read_table(spark, sf001, "vocab_terms")).count() == 0


def test_the_released_model_is_the_best_and_can_be_loaded(spark, sf001, tmp_path):
    folder = str(tmp_path / "release")
    rows = {r.model: r for r in picture_jobs.release_best_model(spark, sf001, folder).collect()}
    assert set(picture_jobs.release_best_model(spark, sf001, folder).collect()) == set(rows.values())
    best = [r for r in rows.values() if r.released]
    assert len(best) == 1 and best[0].accuracy == max(r.accuracy for r in rows.values()) and "new" in rows
    released = mo.load_linear_model(spark, f"{folder}/released", None)
    assert best[0].model != "new" or released == mo.load_linear_model(spark, f"{folder}/new_model")
    lines = [r.value for r in spark.read.text(f"{folder}/features").collect()]
    assert len(lines) >= rows["new"].test_images and all(len(line.split(",")[1].split(" ")) == 64 for line in lines)


def test_right_answers_of_many_models(spark, monkeypatch):
    """Made-up pictures of one colour; models are sent in groups and still all counted."""
    monkeypatch.setattr(release, "MODELS_AT_ONCE", 2)
    random = np.random.default_rng(1)
    colours = random.integers(0, 256, (12, 3))
    pixels = [np.tile(c, (4, 5, 1)).astype(np.uint8) for c in colours]
    rows = [((bytearray(p[:, :, ::-1].tobytes()), 4, 5, 3), float(i % 2)) for i, p in enumerate(pixels)]
    pictures = spark.createDataFrame(rows, "image struct<data binary, height int, width int, nChannels int>, label double")
    models = [(f"m{i}", random.normal(size=64).tolist(), 0.1 * i, 0.5) for i in range(5)]
    x = np.array([imaging.colour_histogram(p) for p in pixels])
    want = {name: int(sum((x @ w + b > 0) == (np.arange(12) % 2 == 1))) for name, w, b, _ in models}
    assert release.count_right(pictures, models) == want
    assert release.count_right(pictures.limit(0), models[:1]) == {"m0": 0}


def test_pictures_are_decoded_once_for_all_models(spark, monkeypatch):
    monkeypatch.setattr(release, "MODELS_AT_ONCE", 2)
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(label):
        read.add(1)
        return label

    rows = [((bytearray(60), 4, 5, 3), float(i % 2)) for i in range(12)]
    pictures = spark.createDataFrame(rows, "image struct<data binary, height int, width int, nChannels int>, label double")
    models = [(f"m{i}", [0.0] * width, 1.0, 0.5) for i, width in enumerate([64, 64, 23040, 64, 23040])]
    assert release.count_right(pictures.withColumn("label", counted("label")), models) == {f"m{i}": 6 for i in range(5)}
    assert read.value == 12


def test_a_tie_goes_to_the_latest_saved_model(spark):
    saved = spark.createDataFrame([(1, 5), (2, 5), (3, 4)], "model_id long, saved_at long")
    chosen = lambda right, n: [r.model for r in release.choose(right, n, saved).filter(F.col("released")).collect()]
    assert chosen({"new": 7, "1": 7, "2": 7, "3": 7}, 10) == ["2"]
    assert chosen({"new": 8, "1": 7, "3": 7}, 10) == ["new"]
    assert chosen({"new": 0, "1": 0}, 0) == [] and release.choose({}, 3, saved).count() == 0
