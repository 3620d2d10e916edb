"""Image jobs over a binary-file listing (path, modified, length, content).

Each job runs one fused Arrow UDF per row batch: the bytes are decoded and the
job's kernel applied in the same Python pass, so pixels cross the JVM/Python
boundary once and are never shuffled between stages (a small input read as a single
split is first spread over the cores). A file that fails to decode gets an
``error`` text instead of stopping the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from aviary.functions import imaging as im
from aviary.functions.partitioning import spread_for_cpu
from aviary.functions.paths import base_name, parent_dir
from aviary.session import ship_package


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


RASTER = _struct(("width", IntegerType()), ("height", IntegerType()), ("channels", IntegerType()),
                 ("data", BinaryType()), ("error", StringType()))
RASTER_COLS = [f.name for f in RASTER.fields]
DECODE_INFO = _struct(("format", StringType()), ("width", IntegerType()), ("height", IntegerType()),
                      ("channels", IntegerType()), ("samples", LongType()), ("peak", IntegerType()),
                      ("error", StringType()))
HISTOGRAM = _struct(("hist", ArrayType(DoubleType())), ("error", StringType()))
PIXELS = _struct(("n", IntegerType()), ("features", ArrayType(IntegerType())), ("error", StringType()))
VARIANT = _struct(("variant", StringType()), ("width", IntegerType()), ("height", IntegerType()),
                  ("channels", IntegerType()), ("data", BinaryType()))
VARIANTS = _struct(("variants", ArrayType(VARIANT)), ("error", StringType()))
KEYPOINT = _struct(("x", IntegerType()), ("y", IntegerType()), ("response", DoubleType()), ("angle", DoubleType()),
                   ("descriptor", BinaryType()))
KEYPOINTS = _struct(("keypoints", ArrayType(KEYPOINT)), ("error", StringType()))


def _run_once(udf: Callable) -> Callable:
    """``udf``, run once for each file even where rows are filtered by its result.

    Spark evaluates a deterministic function a second time for such a filter, and does so before the files are spread.
    """
    return udf.asNondeterministic()


#: Results that a Python worker gathers before it hands them over.
PIECE_BYTES = 8 << 20


def _in_pieces(batches: Iterable, result: Callable, size: Callable) -> Iterator[list]:
    """``result`` of every row of the column batches, in lists whose ``size`` in bytes adds up to about ``PIECE_BYTES``.

    A batch holds thousands of small files whose pixels can be a hundred times larger, so its results
    are never held as a whole.
    """
    for columns in batches:
        piece, held = [], 0
        for row in zip(*columns):
            piece.append(result(*row))
            held += size(piece[-1])
            if held >= PIECE_BYTES:
                yield piece
                piece, held = [], 0
        if piece:
            yield piece


def _decoded(content):
    try:
        return im.decode(None if content is None else bytes(content)), None
    except im.DecodeError as exc:
        return None, str(exc)


def _raster_row(img, err):
    if img is None:
        return {"width": None, "height": None, "channels": None, "data": None, "error": err}
    h, w, c = img.shape
    return {"width": w, "height": h, "channels": c, "data": np.ascontiguousarray(img).tobytes(), "error": None}


@_run_once
@pandas_udf(DECODE_INFO)
def _decode_info(content: pd.Series) -> pd.DataFrame:
    rows = []
    for b in content:
        img, err = _decoded(b)
        fmt = im.sniff_format(bytes(b)) if b is not None else None
        if img is None:
            rows.append({"format": fmt, "width": None, "height": None, "channels": None, "samples": None,
                         "peak": None, "error": err})
        else:
            h, w, c = img.shape
            rows.append({"format": fmt, "width": w, "height": h, "channels": c, "samples": w * h * c,
                         "peak": int(img.max()), "error": None})
    return pd.DataFrame(rows, columns=["format", "width", "height", "channels", "samples", "peak", "error"])


def _rasters(batches: Iterable, kernel: Callable | None = None) -> Iterator[pd.DataFrame]:
    """The decoded pictures of (content, ...) batches after ``kernel(picture, ...)``."""
    def result(content, *settings):
        img, err = _decoded(content)
        if img is not None and kernel:
            try:
                img = kernel(img, *settings)
            except im.DecodeError as exc:
                img, err = None, str(exc)
        return _raster_row(img, err)

    for piece in _in_pieces(batches, result, lambda row: len(row["data"] or b"")):
        yield pd.DataFrame(piece, columns=RASTER_COLS)


@_run_once
@pandas_udf(RASTER)
def _decode_raster(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return _rasters(([content] for content in batches))


@_run_once
@pandas_udf(HISTOGRAM)
def _histogram(content: pd.Series) -> pd.DataFrame:
    rows = []
    for b in content:
        img, err = _decoded(b)
        if img is not None:
            try:
                rows.append({"hist": im.colour_histogram(img).tolist(), "error": None})
                continue
            except im.DecodeError as exc:
                err = str(exc)
        rows.append({"hist": None, "error": err})
    return pd.DataFrame(rows, columns=["hist", "error"])


@_run_once
@pandas_udf(RASTER)
def _resize_nearest(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    return _rasters(batches, im.resize_nearest)


@_run_once
@pandas_udf(RASTER)
def _resize_antialias(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    return _rasters(batches, im.resize_antialias)


@_run_once
@pandas_udf(RASTER)
def _seam_carve(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    decoded = lambda content, width, height: (*_decoded(content), (width, height))
    for piece in _in_pieces(batches, decoded, lambda row: 0 if row[0] is None else row[0].nbytes):
        whole = [(img, size) for img, _, size in piece if img is not None]
        carved = iter(im.seam_carve_all([img for img, _ in whole], [size for _, size in whole]))
        yield pd.DataFrame([_raster_row(None if img is None else next(carved), err) for img, err, _ in piece], columns=RASTER_COLS)


@_run_once
@pandas_udf(RASTER)
def _grey(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return _rasters(([content] for content in batches), im.to_grey)


@_run_once
@pandas_udf(RASTER)
def _blur(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    return _rasters(batches, im.gaussian_blur)


def _list_array(lists: list[np.ndarray | None]) -> pa.ListArray:
    """Integer lists from one flat buffer and its offsets, so wide rows (23,040 values at 96x80) make no per-value Python objects."""
    flat = [np.zeros(0, np.int32) if v is None else v for v in lists]
    offsets = np.cumsum([0, *(v.size for v in flat)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(flat)), mask=pa.array([v is None for v in lists]))


def _samples(content: bytes | None, width: int, height: int) -> tuple[np.ndarray | None, str | None]:
    img, err = _decoded(content)
    if img is not None and width > 0:
        if img.shape[2] not in (3, 4):
            return None, "one channel image has no colour pixels"
        img = im.resize_antialias(img[:, :, :3], width, height)
    return (None, err) if img is None else (img.reshape(-1).astype(np.int32), None)


@_run_once
@arrow_udf(PIXELS)
def _pixels(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Raw samples of (content, width, height); with a target size (> 0) after a Lanczos resize, colour images only."""
    rows = ([c.to_pylist() for c in columns] for columns in batches)
    for piece in _in_pieces(rows, _samples, lambda r: 0 if r[0] is None else r[0].nbytes):
        flats, errs = zip(*piece)
        sizes = pa.array([None if v is None else v.size for v in flats], pa.int32())
        yield pa.StructArray.from_arrays([sizes, _list_array(flats), pa.array(errs, pa.string())], names=["n", "features", "error"])


def _four_variants(content: bytes | None, width: int, height: int, radius: float) -> dict:
    img, err = _decoded(content)
    if img is None:
        return {"variants": None, "error": err}
    base = im.resize_antialias(img, width, height)
    grey = im.to_grey(base)
    named = {"raw": base, "grey": grey, "blur": im.gaussian_blur(base, radius), "grey_blur": im.gaussian_blur(grey, radius)}
    return {"variants": [{"variant": name, "width": v.shape[1], "height": v.shape[0], "channels": v.shape[2],
                          "data": np.ascontiguousarray(v).tobytes()} for name, v in named.items()], "error": None}


@_run_once
@pandas_udf(VARIANTS)
def _variants(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for piece in _in_pieces(batches, _four_variants, lambda row: sum(len(v["data"]) for v in row["variants"] or [])):
        yield pd.DataFrame(piece, columns=["variants", "error"])


#: Roughly what one keypoint takes in a Python worker.
KEYPOINT_BYTES = 1000


def _found_keypoints(content: bytes | None, threshold: int, describe: bool) -> dict:
    img, err = _decoded(content)
    if img is None:
        return {"keypoints": None, "error": err}
    kps = im.detect_keypoints(img, threshold)
    descs = im.describe_keypoints(img, kps) if describe else [None] * len(kps)
    return {"keypoints": [{"x": x, "y": y, "response": r, "angle": a, "descriptor": d} for (x, y, r, a), d in zip(kps, descs)], "error": None}


@_run_once
@pandas_udf(KEYPOINTS)
def _keypoints(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for piece in _in_pieces(batches, _found_keypoints, lambda row: KEYPOINT_BYTES * len(row["keypoints"] or [])):
        yield pd.DataFrame(piece, columns=["keypoints", "error"])


def with_keys(files: DataFrame) -> DataFrame:
    """Add key (base name) and class (parent directory) to a file listing.

    Every pixel job starts here, so this is also where the package is shipped to
    the Python workers that run the kernels, and where a small input is spread
    over all cores.
    """
    ship_package(files.sparkSession)
    return spread_for_cpu(files).withColumn("key", base_name(F.col("path"))).withColumn("class", parent_dir(F.col("path")))


def decode_images(files: DataFrame) -> DataFrame:
    """Size, channels, sample count and peak per file, or an error."""
    d = with_keys(files).select("path", "key", "class", _decode_info("content").alias("d"))
    return d.select("path", "key", "class", "d.format", "d.width", "d.height", "d.channels", "d.samples", "d.peak",
                    "d.error")


def rasters(files: DataFrame) -> DataFrame:
    """Decoded rasters (width, height, channels, data) with key, class and error."""
    d = with_keys(files).select("path", "key", "class", "length", _decode_raster("content").alias("r"))
    return d.select("path", "key", "class", "length", "r.width", "r.height", "r.channels", "r.data", "r.error")


def rejects(decoded: DataFrame, stage: str) -> DataFrame:
    """Quarantine rows (path, stage, error) of files that failed ``stage``."""
    return decoded.filter(F.col("error").isNotNull()).select("path", F.lit(stage).alias("stage"), "error")


def write_with_quarantine(results: DataFrame, out_path: str, quarantine_path: str, stage: str,
                          partition_by: list[str] | None = None) -> None:
    """Write accepted rows and a side output of rejects; computed once, filtered twice."""
    results = results.persist()
    try:
        ok = results.filter(F.col("error").isNull()).drop("error")
        w = ok.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(out_path)
        rejects(results, stage).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        results.unpersist()


def colour_histograms(files: DataFrame) -> DataFrame:
    """Keyed 64-bin colour-share histogram per file; rejected files carry an error."""
    h = with_keys(files).select("path", "key", "class", "length", _histogram("content").alias("h"))
    return h.select("path", "key", "class", "length", "h.hist", "h.error")


def write_keyed_features(hist: DataFrame, out_dir: str) -> None:
    """Gzip text shards of 'key,v0 v1 ... v63', one directory per class."""
    lines = hist.filter(F.col("error").isNull()).select(
        "class", F.concat("key", F.lit(","), F.array_join(F.transform("hist", lambda v: v.cast("string")), " ")).alias("value"))
    lines.write.mode("errorifexists").partitionBy("class").option("compression", "gzip").text(out_dir)


def _decodable(files: DataFrame) -> DataFrame:
    info = decode_images(files)
    return info.filter(F.col("error").isNull())


def mean_image_size(files: DataFrame) -> DataFrame:
    """Mean decodable size, rounded half to even, and that size scaled to 20%."""
    d = _decodable(files)
    g = d.agg(F.count(F.lit(1)).alias("images"), F.avg("width").alias("mean_width"), F.avg("height").alias("mean_height"))
    g = g.withColumn("width", F.bround("mean_width").cast("int")).withColumn("height", F.bround("mean_height").cast("int"))
    return g.select("images", "mean_width", "mean_height", "width", "height",
                    F.bround(F.col("width") * 0.2).cast("int").alias("scaled_width"),
                    F.bround(F.col("height") * 0.2).cast("int").alias("scaled_height"))


def skip_ratio(files: DataFrame) -> DataFrame:
    """Unreadable share per class directory and overall."""
    d = decode_images(files).select("class", F.col("error").isNotNull().alias("bad"))
    per = d.groupBy("class").agg(F.count(F.lit(1)).alias("files"), F.count_if("bad").alias("unreadable"))
    total = per.agg(F.lit("all").alias("class"), F.sum("files").alias("files"), F.sum("unreadable").alias("unreadable"))
    out = per.unionByName(total).select("class", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                                         F.coalesce("unreadable", F.lit(0)).cast("bigint").alias("unreadable"))
    return out.withColumn("ratio", F.try_divide(F.col("unreadable").cast("double"), F.col("files")))


def _raster_out(df: DataFrame, udf, *args) -> DataFrame:
    """Apply a raster kernel UDF; the package is shipped before the UDF column is built,
    because a Python UDF captures the shipped files when it is first applied."""
    ship_package(df.sparkSession)
    r = spread_for_cpu(df).select("path", udf("content", *args).alias("r"))
    return r.filter(F.col("r.error").isNull()).select("path", "r.width", "r.height", "r.channels", "r.data")


def resize_nearest(files: DataFrame, width: int = 96, height: int = 80) -> DataFrame:
    return _raster_out(files, _resize_nearest, F.lit(width), F.lit(height))


def resize_antialias(files: DataFrame, width: int = 96, height: int = 80) -> DataFrame:
    return _raster_out(files, _resize_antialias, F.lit(width), F.lit(height))


def resize_seam_carve(files: DataFrame, width: int = 24, height: int = 18) -> DataFrame:
    return _raster_out(files, _seam_carve, F.lit(width), F.lit(height))


def gaussian_blur(files: DataFrame, radius: float = 2.0) -> DataFrame:
    return _raster_out(files, _blur, F.lit(radius))


def to_grayscale(files: DataFrame) -> DataFrame:
    return _raster_out(files, _grey).select("path", "width", "height", "data")


def resize_to_mean(files: DataFrame) -> DataFrame:
    """Point-sample every decodable image to the corpus mean size (rounded half to even)."""
    target = mean_image_size(files).select("width", "height").first()
    if target is None or target["width"] is None:
        return resize_nearest(files.limit(0), 1, 1)
    return resize_nearest(files, int(target["width"]), int(target["height"]))


def fit_box(width, height, box_w: int, box_h: int):
    """Size expressions of a shrink-to-fit into (box_w, box_h) keeping the aspect ratio."""
    inside = (width <= box_w) & (height <= box_h)
    wide = width * box_h >= height * box_w
    nh = F.greatest(F.lit(1), F.floor(height * box_w / width + 0.5)).cast("int")
    nw = F.greatest(F.lit(1), F.floor(width * box_h / height + 0.5)).cast("int")
    new_w = F.when(inside, width).when(wide, F.lit(box_w)).otherwise(nw)
    new_h = F.when(inside, height).when(wide, nh).otherwise(F.lit(box_h))
    return new_w, new_h


def resize_to_fit(files: DataFrame, box_w: int = 32, box_h: int = 24) -> DataFrame:
    """Fitted output sizes; computed from the decoded sizes as column expressions."""
    d = _decodable(files)
    nw, nh = fit_box(F.col("width"), F.col("height"), box_w, box_h)
    return d.select("path", nw.alias("w2"), nh.alias("h2"), "width", "height").select(
        "path", F.col("w2").alias("width"), F.col("h2").alias("height"),
        ((F.col("w2") != F.col("width")) | (F.col("h2") != F.col("height"))).alias("scaled"))


def pixel_features(files: DataFrame) -> DataFrame:
    """Raw samples of each decodable image at its own size."""
    p = with_keys(files).select("path", "key", "class", _pixels("content", F.lit(0), F.lit(0)).alias("p"))
    return p.filter(F.col("p.error").isNull()).select("path", "key", "class", "p.n", "p.features")


def resized_pixel_features(files: DataFrame, width: int = 96, height: int = 80) -> DataFrame:
    """width*height*3 samples after a Lanczos resize, with key, class directory and error."""
    p = with_keys(files).select("path", "key", "class", _pixels("content", F.lit(width), F.lit(height)).alias("p"))
    return p.select("path", "key", "class", "p.n", "p.features", "p.error")


def variants_or_errors(files: DataFrame, width: int = 96, height: int = 80, radius: float = 2.0) -> DataFrame:
    """One resize per image, four variants: raw, grey, raw blurred, grey blurred. A file that doesn't decode has one row with its error."""
    v = with_keys(files).select("path", "key", "class",
                                _variants("content", F.lit(width), F.lit(height), F.lit(radius)).alias("v"))
    return v.select("path", "key", "class", "v.error", F.inline_outer("v.variants"))


def image_variants(files: DataFrame, width: int = 96, height: int = 80, radius: float = 2.0) -> DataFrame:
    """The variants of all images that decode, see ``variants_or_errors``."""
    return variants_or_errors(files, width, height, radius).filter("error is null").drop("error")


def variant_files(variants: DataFrame) -> DataFrame:
    """What ``write_files`` stores of ``variants_or_errors``: ``<variant>/<class>/<key>.pgm``, ``.ppm`` in colour, ``.pam`` with alpha."""
    size = F.concat_ws(" ", "width", "height")
    alpha = F.format_string("P7\nWIDTH %d\nHEIGHT %d\nDEPTH 4\nMAXVAL 255\nTUPLTYPE RGB_ALPHA\nENDHDR\n", "width", "height")
    plain = lambda magic: F.concat(F.lit(f"{magic}\n"), size, F.lit("\n255\n"))
    head = F.when(F.col("channels") == 1, plain("P5")).when(F.col("channels") == 3, plain("P6")).otherwise(alpha)
    ending = F.when(F.col("channels") == 1, ".pgm").when(F.col("channels") == 3, ".ppm").otherwise(".pam")
    return variants.select(F.concat(F.concat_ws("/", "variant", "class", "key"), ending).alias("file"),
                           F.concat(head.cast("binary"), "data").alias("content"), "path", F.lit("variants").alias("stage"), "error")


def keypoints(files: DataFrame, threshold: int = 20, describe: bool = False) -> DataFrame:
    k = with_keys(files).select("path", "key", "class",
                                _keypoints("content", F.lit(threshold), F.lit(describe)).alias("k"))
    return k.filter(F.col("k.error").isNull()).select("path", "key", "class", F.col("k.keypoints").alias("keypoints"))


def strongest(kps, k: int):
    """The k strongest keypoints (response desc, then y, x) of a keypoint array column."""
    ordered = F.array_sort(kps, lambda a, b: F.when(a["response"] > b["response"], -1)
                           .when(a["response"] < b["response"], 1)
                           .when(a["y"] != b["y"], a["y"] - b["y"])
                           .otherwise(a["x"] - b["x"]))
    return F.slice(ordered, 1, k)


def _strongest_descriptors(content: bytes | None, k: int, threshold: int) -> tuple[int | None, np.ndarray | None, str | None]:
    img, err = _decoded(content)
    if img is None:
        return None, None, err
    kps = sorted(im.detect_keypoints(img, threshold), key=lambda p: (-p[2], p[1], p[0]))
    values = np.zeros(k * 32, dtype=np.int32)
    described = np.frombuffer(b"".join(im.describe_keypoints(img, kps[:k])), dtype=np.uint8)
    values[:described.size] = described
    return len(kps), values, None


@_run_once
@arrow_udf(_struct(("found", IntegerType()), ("features", ArrayType(IntegerType())), ("error", StringType())))
def _keypoint_vector(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Descriptor bytes of the k strongest keypoints (response desc, then y, x), zero-padded
    to k*32 values, built in one pass with the detection."""
    rows = ([c.to_pylist() for c in columns] for columns in batches)
    for piece in _in_pieces(rows, _strongest_descriptors, lambda r: 0 if r[1] is None else r[1].nbytes):
        found, values, errs = zip(*piece)
        yield pa.StructArray.from_arrays([pa.array(found, pa.int32()), _list_array(values), pa.array(errs, pa.string())],
                                         names=["found", "features", "error"])


def keypoint_features(files: DataFrame, k: int = 50, threshold: int = 20) -> DataFrame:
    """k * 32 byte values per decodable image from its strongest descriptors, zero-padded."""
    v = with_keys(files).select("path", "key", "class", _keypoint_vector("content", F.lit(k), F.lit(threshold)).alias("v"))
    return v.filter(F.col("v.error").isNull()).select("path", "key", "class", F.col("v.found").alias("found"),
                                                      F.col("v.features").alias("features"))


def write_variants(variants: DataFrame, path: str) -> None:
    """Write keyed image variants (raw, grey, blur, grey_blur), one folder per class and variant."""
    variants.write.mode("errorifexists").partitionBy("class", "variant").parquet(path)
