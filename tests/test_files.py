"""File readers and writers, the featurizer Transformer and the jobs' side outputs,
round-tripped through fresh temporary folders."""

import gzip

import numpy as np
from pyspark.sql import functions as F

from aviary.operators import images as im
from aviary.operators.featurize import ImageFeaturizer, register_sql_functions
from aviary.sources import writers
from aviary.sources.tables import read_table


def test_write_images_one_file_each(spark, tmp_path):
    # made-up file names, one trying to leave the folder
    rows = spark.createDataFrame([("1.jpg", b"abc"), ("../escape.jpg", b"def"), ("2.jpg", None)],
                                 "key string, content binary")
    writers.write_images(rows, str(tmp_path / "out"), prefix="r_")
    names = sorted(p.name for p in (tmp_path / "out").iterdir())
    assert names == ["r_1.jpg", "r_escape.jpg"] and (tmp_path / "out" / "r_1.jpg").read_bytes() == b"abc"


def test_featurizer_matches_histograms_and_reloads(spark, sf001, tmp_path):
    files_df = read_table(spark, sf001, "image_files")
    f = ImageFeaturizer(method="histogram")
    got = {r.path: (r.features, r.error) for r in f.transform(files_df).select("path", "features", "error").collect()}
    want = {r.path: (r.hist, r.error) for r in im.colour_histograms(files_df).collect()}
    assert got == want
    f.write().overwrite().save(str(tmp_path / "feat"))
    again = ImageFeaturizer.load(str(tmp_path / "feat"))
    assert again.getOrDefault(again.method) == "histogram"
    px = ImageFeaturizer(method="pixels", width=8, height=6).transform(files_df).filter("error IS NULL").first()
    assert len(px.features) == 8 * 6 * 3


def test_sql_functions(spark, sf001):
    register_sql_functions(spark)
    read_table(spark, sf001, "image_files").createOrReplaceTempView("image_files_sql")
    r = spark.sql("SELECT colour_histogram(content).hist AS h FROM image_files_sql WHERE path LIKE '%.png'").first()
    assert r.h is None or abs(sum(r.h) - 1) < 1e-9


def test_variants_written_per_class(spark, sf001, tmp_path):
    v = im.image_variants(read_table(spark, sf001, "image_files"), 12, 10)
    im.write_variants(v, str(tmp_path / "variants"))
    back = spark.read.parquet(str(tmp_path / "variants"))
    counts = {r.variant: r["count"] for r in back.groupBy("variant").count().collect()}
    assert set(counts) == {"raw", "grey", "blur", "grey_blur"} and len(set(counts.values())) == 1
    assert back.filter("variant = 'grey'").select(F.max("channels")).first()[0] == 1


def test_writers_never_replace_existing_output(spark, tmp_path):
    import pytest

    rows = spark.createDataFrame([("bird", [1.0])], "class string, features array<double>")
    writers.write_feature_matrix(rows, str(tmp_path / "m"))
    with pytest.raises(Exception):
        writers.write_feature_matrix(rows, str(tmp_path / "m"))
    (tmp_path / "imgs").mkdir()
    (tmp_path / "imgs" / "1.jpg").write_bytes(b"kept")
    writers.write_images(spark.createDataFrame([("1.jpg", b"new")], "key string, content binary"), str(tmp_path / "imgs"))
    assert (tmp_path / "imgs" / "1.jpg").read_bytes() == b"kept"


def test_decode_quarantine_and_model_listing(spark, sf001, tmp_path):
    from aviary.operators import models as mo

    decoded = im.decode_images(read_table(spark, sf001, "image_files"))
    im.write_with_quarantine(decoded, str(tmp_path / "sizes"), str(tmp_path / "rejects"), "decode")
    rej = spark.read.parquet(str(tmp_path / "rejects"))
    assert rej.columns == ["path", "stage", "error"] and {r.stage for r in rej.collect()} == {"decode"}
    assert rej.count() + spark.read.parquet(str(tmp_path / "sizes")).count() == decoded.count()
    for name, width in (("a", 64), ("b", 10)):
        mo.save_linear_model(spark, str(tmp_path / "models" / name), [0.0] * width)
    listed = sorted(r.numFeatures for r in mo.read_model_metadata(spark, str(tmp_path / "models" / "*")).collect())
    assert listed == [10, 64]
