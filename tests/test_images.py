"""Pixel kernels on hand-made rasters and the Spark image jobs on the stored files."""

import os
import struct
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aviary.functions import imaging as im
from aviary.operators import images as im_ops
from aviary.plans import image_jobs


def png_bytes(img: np.ndarray, filters=(0, 1, 2, 3, 4)) -> bytes:
    """Encode an 8-bit raster as PNG, cycling through the given row filters."""
    h, w, c = img.shape
    colour = {1: 0, 3: 2, 4: 6}[c]
    bpp, raw, prev = c, bytearray(), np.zeros(w * c, dtype=np.int64)
    for y in range(h):
        ft = filters[y % len(filters)]
        cur = img[y].reshape(-1).astype(np.int64)
        out = []
        for i in range(w * c):
            a = cur[i - bpp] if i >= bpp else 0
            b = prev[i]
            cc = prev[i - bpp] if i >= bpp else 0
            if ft == 0:
                p = 0
            elif ft == 1:
                p = a
            elif ft == 2:
                p = b
            elif ft == 3:
                p = (a + b) // 2
            else:
                pa, pb, pc = abs(b - cc), abs(a - cc), abs(a + b - 2 * cc)
                p = a if pa <= pb and pa <= pc else (b if pb <= pc else cc)
            out.append((int(cur[i]) - p) % 256)
        raw += bytes([ft]) + bytes(out)
        prev = cur

    def chunk(t, d):
        return struct.pack(">I", len(d)) + t + d + struct.pack(">I", zlib.crc32(t + d) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return im.PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def pgm_bytes(img: np.ndarray) -> bytes:
    h, w, _ = img.shape
    return f"P5\n# a comment\n{w} {h}\n255\n".encode() + img.tobytes()


RNG = np.random.default_rng(7)


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_png_round_trip_all_filters(channels):
    img = RNG.integers(0, 256, size=(7, 9, channels), dtype=np.uint8)
    assert np.array_equal(im.decode(png_bytes(img)), img)


def test_pgm_round_trip():
    img = RNG.integers(0, 256, size=(5, 4, 1), dtype=np.uint8)
    assert np.array_equal(im.decode(pgm_bytes(img)), img)


# made-up empty, corrupt and missing file contents for the test
@pytest.mark.parametrize("data", [b"", b"\xff\xd8\xff\xe0 not really a jpeg", None])
def test_undecodable(data):
    with pytest.raises(im.DecodeError):
        im.decode(data)


def test_truncated_png():
    # a made-up image cut in half for the test
    full = png_bytes(RNG.integers(0, 256, size=(6, 6, 3), dtype=np.uint8))
    with pytest.raises(im.DecodeError):
        im.decode(full[: len(full) // 2])


@pytest.mark.parametrize("rgb,expected", [((0, 0, 0), 0), ((63, 63, 63), 0), ((64, 64, 64), 21), ((128, 128, 128), 42),
                                          ((255, 0, 0), 3), ((0, 255, 0), 12), ((0, 0, 255), 48), ((255, 255, 255), 63)])
def test_histogram_bins(rgb, expected):
    img = np.array(rgb, dtype=np.uint8).reshape(1, 1, 3)
    h = im.colour_histogram(img)
    assert h[expected] == 1.0 and h.sum() == 1.0


def test_histogram_ignores_order_and_alpha():
    img = RNG.integers(0, 256, size=(8, 5, 4), dtype=np.uint8)
    flat = img.reshape(-1, 4)
    shuffled = flat[RNG.permutation(len(flat))].reshape(5, 8, 4)
    a, b = im.colour_histogram(img), im.colour_histogram(shuffled)
    assert np.allclose(a, b) and abs(a.sum() - 1) < 1e-12
    assert np.allclose(a, im.colour_histogram(img[:, :, :3]))
    with pytest.raises(im.DecodeError):
        im.colour_histogram(img[:, :, :1])


def test_nearest_resize_rule_and_laws():
    img = RNG.integers(0, 256, size=(7, 11, 3), dtype=np.uint8)
    assert np.array_equal(im.resize_nearest(img, 11, 7), img)
    out = im.resize_nearest(img, 5, 4)
    for y in range(4):
        for x in range(5):
            assert np.array_equal(out[y, x], img[((2 * y + 1) * 7) // 8, ((2 * x + 1) * 11) // 10])
    flat = np.full((6, 6, 1), 77, dtype=np.uint8)
    assert (im.resize_nearest(flat, 13, 3) == 77).all()


def test_antialias_identity_flat_and_size():
    img = RNG.integers(0, 256, size=(9, 12, 3), dtype=np.uint8)
    assert np.array_equal(im.resize_antialias(img, 12, 9), img)
    flat = np.full((30, 40, 3), 200, dtype=np.uint8)
    out = im.resize_antialias(flat, 96, 80)
    assert out.shape == (80, 96, 3) and (out == 200).all()
    assert (im.resize_antialias(flat, 7, 5) == 200).all()


def test_fit_size_laws():
    for w in range(1, 60, 7):
        for h in range(1, 60, 5):
            nw, nh = im.fit_size(w, h, 32, 24)
            assert nw <= 32 and nh <= 24 and nw <= w and nh <= h and nw >= 1 and nh >= 1
    assert im.fit_size(20, 10, 32, 24) == (20, 10)
    assert im.fit_size(64, 24, 32, 24) == (32, 12)


def test_grey_law_and_rule():
    v = RNG.integers(0, 256, size=(4, 4, 1), dtype=np.uint8)
    assert np.array_equal(im.to_grey(np.repeat(v, 3, axis=2)), v)
    px = np.array([10, 200, 30], dtype=np.uint8).reshape(1, 1, 3)
    assert im.to_grey(px)[0, 0, 0] == (299 * 10 + 587 * 200 + 114 * 30 + 500) // 1000


def test_blur_keeps_flat_images_and_smooths():
    flat = np.full((9, 9, 3), 42, dtype=np.uint8)
    assert (im.gaussian_blur(flat, 2) == 42).all()
    spike = np.zeros((15, 15, 1), dtype=np.uint8)
    spike[7, 7, 0] = 255
    out = im.gaussian_blur(spike, 2)
    assert out[7, 7, 0] < 255 and out[7, 9, 0] > 0


def test_seam_carve_size():
    img = RNG.integers(0, 256, size=(20, 30, 3), dtype=np.uint8)
    assert im.seam_carve(img, 24, 18).shape == (18, 24, 3)
    assert im.seam_carve(img, 40, 40).shape == img.shape


def _squares(offset=(0, 0)):
    img = np.full((80, 96, 1), 30, dtype=np.uint8)
    for (x, y) in [(20, 20), (55, 30), (30, 50)]:
        x, y = x + offset[0], y + offset[1]
        img[y:y + 12, x:x + 12] = 220
    return img


def test_keypoints_follow_translation_and_flat_has_none():
    a = {(x, y) for x, y, _, _ in im.detect_keypoints(_squares())}
    b = {(x - 5, y - 3) for x, y, _, _ in im.detect_keypoints(_squares((5, 3)))}
    assert a and a == b
    assert im.detect_keypoints(np.full((80, 96, 1), 99, dtype=np.uint8)) == []
    kps = im.detect_keypoints(_squares())
    descs = im.describe_keypoints(_squares(), kps)
    assert all(len(d) == 32 for d in descs)


def _files(base):
    con = duckdb.connect()
    return con.execute(f"SELECT path, length, content FROM '{os.path.join(base, 'image_files')}.parquet'").fetchall()


def _header_size(content: bytes):
    if content[:8] == im.PNG_SIGNATURE:
        w, h, _, colour = struct.unpack(">IIBB", content[16:26])
        return w, h, im.PNG_CHANNELS.get(colour)
    if content[:2] == b"P5":
        w, h = content.split()[1:3]
        return int(w), int(h), 1
    return None


def test_decode_images_against_headers(spark, sf001):
    got = {r.path: r for r in image_jobs.decode_images(spark, sf001).collect()}
    files = _files(sf001)
    assert len(got) == len(files)
    for path, length, content in files:
        r = got[path]
        content = bytes(content or b"")
        if r.error is None:
            assert (r.width, r.height, r.channels) == _header_size(content)
            assert r.samples == r.width * r.height * r.channels and 0 <= r.peak <= 255
        else:
            assert r.width is None and r.samples is None
        if length == 0:
            assert r.error is not None


def test_histograms_cover_every_file(spark, sf001):
    rows = image_jobs.extract_histogram_features(spark, sf001).collect()
    assert len(rows) == len(_files(sf001))
    for r in rows:
        assert (r.hist is None) != (r.error is None)
        if r.hist is not None:
            assert len(r.hist) == 64 and abs(sum(r.hist) - 1) < 1e-9


def test_classification_is_independent_of_partitioning(spark, sf001):
    from aviary.operators.models import check_rule_weights
    from aviary.sources.tables import read_table

    files = read_table(spark, sf001, "image_files")
    a = image_jobs.classify_files(files, check_rule_weights()).collect()
    b = image_jobs.classify_files(files.repartition(5), check_rule_weights()).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    hist = {r.path: r.hist for r in image_jobs.extract_histogram_features(spark, sf001).collect()}
    w = np.array(check_rule_weights())
    for r in a:
        if r.error is None:
            m = float(np.dot(w, hist[r.path]))
            assert r.prediction == (1.0 if m > 0 else 0.0) and r.class_name == ("bird" if m > 0 else "park")


def test_classify_rejects_bad_models(spark, sf001):
    from aviary.sources.tables import read_table

    files = read_table(spark, sf001, "image_files")
    with pytest.raises(ValueError):
        image_jobs.classify_files(files, [0.0] * 63)
    with pytest.raises(ValueError):
        image_jobs.classify_files(files, [0.0] * 64, method="surf")


def test_mean_size_and_skip_ratio(spark, sf001):
    info = image_jobs.decode_images(spark, sf001).collect()
    ok = [r for r in info if r.error is None]
    m = image_jobs.mean_image_size(spark, sf001).first()
    mw = sum(r.width for r in ok) / len(ok)
    assert m.images == len(ok) and abs(m.mean_width - mw) < 1e-9 and m.width == round(mw)
    assert m.scaled_width == round(m.width * 0.2)
    ratio = {r["class"]: r for r in image_jobs.skip_ratio(spark, sf001).collect()}
    assert ratio["all"].files == len(info) and ratio["all"].unreadable == len(info) - len(ok)


def test_nearest_resize_job_matches_kernel(spark, sf001):
    files = {p: bytes(c or b"") for p, _, c in _files(sf001)}
    for r in image_jobs.resize_nearest(spark, sf001, 20, 10).collect():
        src = im.decode(files[r.path])
        assert r.data == im.resize_nearest(src, 20, 10).tobytes() and r.channels == src.shape[2]


def test_extraction_and_scoring_plans_add_no_exchange(spark, sf001):
    """On an input that already spans the cluster, extraction and scoring add no shuffle."""
    from aviary.operators.models import check_rule_weights
    from aviary.sources.tables import read_table

    files = read_table(spark, sf001, "image_files").repartition(spark.sparkContext.defaultParallelism)
    for df in (im_ops.colour_histograms(files), image_jobs.classify_files(files, check_rule_weights()),
               im_ops.pixel_features(files), im_ops.resize_nearest(files, 8, 8)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, plan


def test_pixel_rows_match_kernel(spark, sf001):
    files = {p: bytes(c or b"") for p, _, c in _files(sf001)}
    rows = image_jobs.pixel_features(spark, sf001).collect()
    assert len(rows) == sum(1 for c in files.values() if _decodes(c))
    for r in rows:
        src = im.decode(files[r.path])
        assert r.n == src.size and r.features == src.reshape(-1).tolist() and r.key == r.path.rsplit("/", 1)[1]
    resized = image_jobs.extract_pixel_features(spark, sf001).collect()
    for r in resized:
        if r.error is None:
            assert r.n == 23040 and len(r.features) == 23040
            src = im.decode(files[r.path])
            assert r.features == im.resize_antialias(src[:, :, :3], 96, 80).reshape(-1).tolist()
        else:
            assert r.features is None and r.n is None


def _decodes(content):
    try:
        im.decode(content)
        return True
    except im.DecodeError:
        return False


def test_image_holdout_accuracy_accounts_for_every_labelled_file(spark, sf001):
    rows = {r.split: r for r in image_jobs.image_holdout_accuracy(spark, sf001).collect()}
    labelled = sum(1 for p, _, _ in _files(sf001) if p.split("/")[-2] in ("bird", "park"))
    assert sum(r.rows + r.rejected for r in rows.values()) == labelled
    assert rows["test"].accuracy >= 0.8


def test_fit_and_grey_jobs_match_kernels(spark, sf001):
    files = {p: bytes(c or b"") for p, _, c in _files(sf001)}
    fits = image_jobs.resize_to_fit(spark, sf001).collect()
    assert len(fits) == sum(1 for c in files.values() if _decodes(c))
    for r in fits:
        h, w = im.decode(files[r.path]).shape[:2]
        assert (r.width, r.height) == im.fit_size(w, h, 32, 24) and r.scaled == ((r.width, r.height) != (w, h))
    for r in image_jobs.to_grayscale(spark, sf001).collect():
        assert r.data == im.to_grey(im.decode(files[r.path])).tobytes()


def test_clean_filter_scores_only_unreviewed_images(spark, sf001):
    reviewed = {r[0] for r in duckdb.connect().execute(
        f"SELECT DISTINCT image_key FROM '{os.path.join(sf001, 'image_reviews')}.parquet'").fetchall()}
    files = _files(sf001)
    rows = image_jobs.filter_clean_images(spark, sf001).collect()
    assert not {r.path.rsplit("/", 1)[1] for r in rows} & reviewed
    assert len(rows) == sum(1 for p, _, _ in files if p.rsplit("/", 1)[1] not in reviewed)
    bad = {p for p, _, c in files if not _decodes(bytes(c or b""))}
    assert all(not r.keep for r in rows if r.path in bad)


def test_keypoint_jobs(spark, sf001):
    files = {p: bytes(c or b"") for p, _, c in _files(sf001)}
    for r in image_jobs.keypoint_features(spark, sf001).collect():
        assert len(r.features) == 1600 and all(0 <= v <= 255 for v in r.features)
        assert all(v == 0 for v in r.features[min(r.found, 50) * 32:])
        assert r.found == len(im.detect_keypoints(im.decode(files[r.path])))
    top = image_jobs.top_keypoints(spark, sf001, k=2).collect()
    by_path = {}
    for r in top:
        by_path.setdefault(r.path, []).append(r)
    for path, rs in by_path.items():
        rs.sort(key=lambda r: r.rank)
        assert len(rs) <= 2 and all(a.response >= b.response for a, b in zip(rs, rs[1:]))
    strong = image_jobs.top_keypoints(spark, sf001, threshold=0.05).collect()
    assert all(r.response > 0.05 for r in strong)


def test_clean_set_holds_kept_files_with_bytes(spark, sf001, tmp_path):
    from aviary.sources.tables import read_table

    kept = image_jobs.filter_clean_images(spark, sf001)
    image_jobs.write_clean_set(kept, read_table(spark, sf001, "image_files"), str(tmp_path / "clean"))
    stored = spark.read.parquet(str(tmp_path / "clean"))
    assert {r.path for r in stored.select("path").collect()} == {r.path for r in kept.filter("keep").collect()}
    assert stored.filter("content IS NULL").count() == 0


def _results_at_once(udf, files: int, *settings) -> list[int]:
    """How many results come at a time when ``files`` small files arrive in one batch."""
    content = png_bytes(np.full((4, 5, 3), 90, np.uint8))
    columns = tuple(pd.Series([value] * files) for value in (content, *settings))
    sizes = [len(piece) for piece in udf.func(iter([columns if settings else columns[0]]))]
    assert sum(sizes) == files
    return sizes


def test_pixel_lists_are_handed_over_in_pieces():
    """A list of 96x80 colour pixels takes 92,160 bytes."""
    content = png_bytes(np.full((4, 5, 3), 90, np.uint8))
    batch = pa.array([content, b"", None] * 200), pa.array([96] * 600), pa.array([80] * 600)
    pieces = list(im_ops._pixels.func(iter([batch])))
    assert sum(map(len, pieces)) == 600 and all(p.nbytes < 2 * im_ops.PIECE_BYTES for p in pieces) and len(pieces) > 1
    rows = [r for p in pieces for r in p.to_pylist()]
    assert rows[0] == {"n": 23040, "features": [90] * 23040, "error": None} == rows[-3]
    assert rows[1] == rows[2] == {"n": None, "features": None, "error": "empty file"}


def test_variants_are_handed_over_in_pieces():
    """The four variants of a 96x80 picture take 61,440 bytes."""
    assert max(_results_at_once(im_ops._variants, 400, 96, 80, 2.0)) < 150


def test_smoothly_resized_pictures_are_handed_over_in_pieces():
    """A 96x80 colour picture takes 23,040 bytes."""
    assert max(_results_at_once(im_ops._resize_antialias, 800, 96, 80)) < 400


def test_seams_of_many_pictures_are_found_together():
    """Pictures of different sizes, targets and channels get the same result as alone, and the cheapest seam goes."""
    pictures = [RNG.integers(0, 256, (h, w, c)).astype(np.uint8) for h, w, c in [(9, 12, 3), (5, 4, 1), (12, 7, 4), (1, 6, 3), (8, 8, 3)]]
    sizes = [(7, 6), (9, 9), (3, 12), (2, 1), (8, 3)]
    carved = im.seam_carve_all(pictures, sizes)
    assert [p.shape for p in carved] == [(6, 7, 3), (5, 4, 1), (12, 3, 4), (1, 2, 3), (3, 8, 3)]
    assert all(np.array_equal(a, im.seam_carve(p, *size)) for a, p, size in zip(carved, pictures, sizes))
    flat_column = np.array([[0, 90, 7, 7, 200]] * 4, np.uint8)[:, :, None]
    assert im.seam_carve(flat_column, 4, 4)[0, :, 0].tolist() == [0, 90, 7, 200]


def test_blurred_pictures_are_handed_over_in_pieces(monkeypatch):
    monkeypatch.setattr(im_ops, "PIECE_BYTES", 600)
    assert _results_at_once(im_ops._blur, 25, 2.0) == [10, 10, 5]


@pytest.mark.parametrize("describe", [True, False])
def test_keypoints_are_handed_over_in_pieces(monkeypatch, describe):
    monkeypatch.setattr(im_ops, "PIECE_BYTES", im_ops.KEYPOINT_BYTES)
    content = png_bytes(np.repeat(_squares()[:, :, None], 3, axis=2) if _squares().ndim == 2 else _squares())
    pieces = list(im_ops._keypoints.func(iter([(pd.Series([content] * 3), pd.Series([20] * 3), pd.Series([describe] * 3))])))
    assert [len(p) for p in pieces] == [1, 1, 1]
    assert all((k["descriptor"] is not None) == describe for p in pieces for k in p["keypoints"][0])


def test_keypoint_features_are_handed_over_in_pieces():
    """Fifty descriptors take 6,400 bytes as integers; a picture without keypoints has zeros."""
    content = png_bytes(np.full((4, 5, 3), 90, np.uint8))
    pieces = list(im_ops._keypoint_vector.func(iter([(pa.array([content] * 3000), pa.array([50] * 3000), pa.array([20] * 3000))])))
    assert sum(map(len, pieces)) == 3000 and max(map(len, pieces)) < 1500
    assert pieces[-1][0].as_py() == {"found": 0, "features": [0] * 1600, "error": None}


def test_point_sampled_pictures_are_handed_over_in_pieces():
    """A 96x80 colour picture takes 23,040 bytes."""
    assert max(_results_at_once(im_ops._resize_nearest, 800, 96, 80)) < 400
