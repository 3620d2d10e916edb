"""Single bad values and repeated rows must not end a job or change its result. All inputs are made up for the tests."""

import struct
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from aviary.functions import imaging
from aviary.operators import catalog, features, photos


def test_deep_pages_match_a_plain_sort(spark):
    rows = spark.range(400_000).select(F.col("id").alias("photo_id"), F.lit("photo").alias("media_type"),
                                       F.timestamp_seconds(F.xxhash64("id") % 1000).alias("date_uploaded"))
    want = rows.toPandas().sort_values(["date_uploaded", "photo_id"], ascending=[False, True]).photo_id.to_numpy()
    for page in (3, 150, 390):
        got = {r.position: r.photo_id for r in photos.paginate_photos(rows, 1000, page).collect()}
        assert got == {p: want[p - 1] for p in range((page - 1) * 1000 + 1, page * 1000 + 1)}


def test_bad_times_become_null(spark):
    fields = [[""] * 23 for _ in range(2)]
    for i, f in enumerate(fields):
        f[0], f[3], f[4], f[22] = str(i), "2011-02-03 04:05:0%d.0" % i, str(i), "0"
    fields[0][3], fields[0][4] = "2011-02-03 04:05:60.0", "9223372036854775807"
    dump = spark.createDataFrame([("a", i, "\t".join(f)) for i, f in enumerate(fields)], "file_name string, line_no long, line string")
    got = {r.photo_id: (r.date_taken, r.date_uploaded) for r in catalog.catalog_from_dump(dump).collect()}
    assert got[0] == (None, None) and None not in got[1]


def test_filter_runs_before_the_shuffle(spark):
    dump = spark.createDataFrame([("a", 1, "x")], "file_name string, line_no long, line string")
    plan = catalog.catalog_from_dump(dump, photos.has_tag("zebra"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    assert max(i for i, x in enumerate(lines) if "zebra" in x) > max(i for i, x in enumerate(lines) if "Join" in x)


def search_rows(spark, *bodies):
    rows = [(i, "image_search", "v=1.0&q=owl&start=0", "bird", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, service string, params string, category string, body string").withColumn("fetched_at", F.timestamp_seconds(F.lit(0)))


@pytest.mark.parametrize("value,good", [("1d", False), ("1f", False), ("1e-5", True), ("-.5", True), ("NaN", False), ("1e999", False)])
def test_only_plain_numbers_are_features(spark, value, good):
    rows = spark.createDataFrame([("/f/bird/x", 1, "k," + value)], "file_name string, line_no long, line string")
    assert (features.parse_feature_lines(rows, 1).first().reason is None) == good


def png(pixels: np.ndarray, kinds, size=None) -> bytes:
    """An RGB PNG of ``pixels`` whose rows use the filters ``kinds`` in turn, by the format's own definition."""
    h, w, _ = pixels.shape
    p = np.zeros((h + 1, w + 1, 3), np.int64)
    p[1:, 1:] = pixels
    a, b, c = p[1:, :-1], p[:-1, 1:], p[:-1, :-1]
    far = np.stack([abs(b - c), abs(a - c), abs(a + b - 2 * c)])
    near = np.take_along_axis(np.stack([a, b, c]), far.argmin(0)[None], 0)[0]
    guess = [0 * a, a, b, (a + b) // 2, near]
    raw = b"".join(bytes([k]) + ((p[y + 1, 1:] - guess[k][y]) % 256).astype(np.uint8).tobytes() for y, k in zip(range(h), np.resize(kinds, h).tolist()))
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    header = struct.pack(">IIBBBBB", *(size or (w, h)), 8, 2, 0, 0, 0)
    return imaging.PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [4, 0, 3, 1, 2]])
def test_every_row_filter_decodes(kinds):
    for shape in ((7, 5, 3), (1, 9, 3), (9, 1, 3)):
        pixels = np.random.default_rng(1).integers(0, 256, shape).astype(np.uint8)
        assert np.array_equal(imaging.decode(png(pixels, kinds)), pixels)


def test_large_pictures_decode_fast_and_damage_is_found():
    pixels = np.random.default_rng(1).integers(0, 256, (398, 478, 3)).astype(np.uint8)
    data = png(pixels, [4])
    start = time.process_time()
    assert np.array_equal(imaging.decode(data), pixels)
    assert time.process_time() - start < 0.3  # a loop over bytes takes longer still
    small = png(pixels[:4, :4], [0])
    for bad in (small[:20] + b"\x09" + small[21:], png(pixels[:4, :4], [0], (4, 3))):
        with pytest.raises(imaging.DecodeError):
            imaging.decode(bad)
