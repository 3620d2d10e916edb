"""Raw JPEG and PNG files are fetched to a folder and scored by saved models."""

import pytest

from aviary.operators import fetch, models, raw_images
from aviary.plans import image_jobs


def paint(spark, path, rgb):
    """Write a plain image of one colour through Java's image library."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(40, 30, jvm.java.awt.image.BufferedImage.TYPE_3BYTE_BGR)
    for x in range(40):
        for y in range(30):
            image.setRGB(x, y, rgb)
    assert jvm.javax.imageio.ImageIO.write(image, path.suffix[1:], jvm.java.io.File(str(path)))


@pytest.mark.parametrize("method", ["histogram", "pixels"])
def test_fetched_files_are_scored(spark, tmp_path, method):
    source = tmp_path / "source"
    source.mkdir()
    paint(spark, source / "red.jpg", 0xE01010)
    paint(spark, source / "blue.png", 0x1010E0)
    (source / "broken.jpg").write_bytes(b"made-up bytes that are no image")
    requests = [(p.name, p.as_uri()) for p in source.iterdir()] + [("gone.jpg", (source / "gone.jpg").as_uri())]
    photos = tmp_path / "photos"
    fetch.fetch_to_files(spark.createDataFrame(requests, "key string, url string"), str(photos), retries=0)
    assert {p.name for p in photos.iterdir() if not p.name.startswith(".")} == {"red.jpg", "blue.png", "broken.jpg"}

    rows = {r.key: r for r in raw_images.file_features(spark, str(photos), method).collect()}
    weights = [a - b for a, b in zip(rows["red.jpg"].features, rows["blue.png"].features)]
    if method == "pixels":
        assert rows["red.jpg"].features[0] > 0.8 and rows["blue.png"].features[2] > 0.8
    models.save_linear_model(spark, str(tmp_path / "model"), weights)
    got = {r.key: r.class_name for r in image_jobs.predict_files(spark, str(photos), str(tmp_path / "model"), method).collect()}
    assert got == {"red.jpg": "bird", "blue.png": "park", "broken.jpg": None}
    assert image_jobs.predict_files(spark, str(photos / "red.jpg"), str(tmp_path / "model"), method).count() == 1


def test_many_small_files_share_a_task(spark, tmp_path):
    cores, size = spark.sparkContext.defaultParallelism, "spark.sql.files.maxPartitionBytes"
    for i in range(4 * cores + 10):
        (tmp_path / f"{i}.jpg").write_bytes(b"made-up bytes that are no image")
    before = spark.conf.get(size)
    spark.conf.set(size, "4m")  # one file fills a partition
    try:
        pictures = raw_images.read_pictures(spark, str(tmp_path))
        assert pictures.rdd.getNumPartitions() == 4 * cores and pictures.count() == 4 * cores + 10
    finally:
        spark.conf.set(size, before)
