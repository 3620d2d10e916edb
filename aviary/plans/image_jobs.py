"""Image jobs over the fetched image files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions.paths import digest_split_value, parent_dir
from aviary.operators import files as fl
from aviary.operators import images as im
from aviary.operators import models as mo
from aviary.operators import raw_images as raw
from aviary.session import stored_once
from aviary.sources.tables import read_table

CLASS_LABELS = {"bird": 1.0, "park": 0.0}
SEED = 42


def _files(spark: SparkSession, base: str) -> DataFrame:
    """The image-file listing of ``base``."""
    return read_table(spark, base, "image_files")


def decode_images(spark: SparkSession, base: str) -> DataFrame:
    """Size, channels, sample count and peak of every image file, or its decode error."""
    return im.decode_images(_files(spark, base))


def extract_histogram_features(spark: SparkSession, base: str) -> DataFrame:
    """A keyed 64-bin colour-share histogram per image file, or the reject reason."""
    return im.colour_histograms(_files(spark, base)).select("path", "key", "class", "hist", "error")


def classify_images(spark: SparkSession, base: str, weights: list[float] | None = None, intercept: float = 0.0,
                    method: str = "histogram") -> DataFrame:
    """Score every file with a 64-weight histogram model and name the predicted class."""
    return classify_files(_files(spark, base), weights or mo.check_rule_weights(), intercept, method)


METHODS = {"histogram": 64}


def classify_files(files: DataFrame, weights: list[float], intercept: float = 0.0, method: str = "histogram") -> DataFrame:
    """Score files with histogram weights; predictions are named 'bird' or 'park'."""
    if method not in METHODS:
        raise ValueError(f"unknown feature method: {method!r}")
    if len(weights) != METHODS[method]:
        raise ValueError(f"model has {len(weights)} features; method {method!r} needs {METHODS[method]}")
    h = im.colour_histograms(files).withColumnRenamed("hist", "features")
    return _named(mo.score(h, weights, intercept))


def _named(scored: DataFrame) -> DataFrame:
    """Predictions with their class names; null for files with an error."""
    ok = F.col("error").isNull()
    return scored.select(
        "path", "key", F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.col("probability")).alias("probability"),
        F.when(ok, F.when(F.col("prediction") == 1.0, F.lit("bird")).otherwise(F.lit("park"))).alias("class_name"),
        "error")


def predict_files(spark: SparkSession, base: str, model_path: str, method: str = "histogram") -> DataFrame:
    """Name the class of each raw image file (JPEG, PNG...) under a path, by a saved model.

    ``method`` names the features the model was trained on: ``histogram`` or ``pixels``.
    """
    if method not in raw.WIDTHS:
        raise ValueError(f"unknown feature method: {method!r}")
    weights, intercept, _ = mo.load_linear_model(spark, model_path, raw.WIDTHS[method])
    return _named(mo.score(raw.file_features(spark, base, method), weights, intercept))


def mean_image_size(spark: SparkSession, base: str) -> DataFrame:
    """Mean size of the decodable images, rounded half to even, and at 20%."""
    return im.mean_image_size(_files(spark, base))


def skip_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Share of unreadable files per class folder and overall."""
    return im.skip_ratio(_files(spark, base))


def resize_nearest(spark: SparkSession, base: str, width: int = 96, height: int = 80) -> DataFrame:
    """Every decodable image point-sampled to an exact size."""
    return im.resize_nearest(_files(spark, base), width, height)


def resize_to_fit(spark: SparkSession, base: str, box_w: int = 32, box_h: int = 24) -> DataFrame:
    """Sizes after shrinking each decodable image into a box, aspect ratio kept."""
    return im.resize_to_fit(_files(spark, base), box_w, box_h)


def resize_to_mean(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable image point-sampled to the corpus mean size."""
    return im.resize_to_mean(_files(spark, base))


def resize_antialias(spark: SparkSession, base: str, width: int = 96, height: int = 80) -> DataFrame:
    """Every decodable image resized with Lanczos-3 resampling to an exact size."""
    return im.resize_antialias(_files(spark, base), width, height)


def resize_seam_carve(spark: SparkSession, base: str, width: int = 24, height: int = 18) -> DataFrame:
    """Every decodable image shrunk to a target size by seam removal."""
    return im.resize_seam_carve(_files(spark, base), width, height)


def to_grayscale(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable image as one-channel luma."""
    return im.to_grayscale(_files(spark, base))


def gaussian_blur(spark: SparkSession, base: str, radius: float = 2.0) -> DataFrame:
    """Every decodable image blurred per channel with a Gaussian."""
    return im.gaussian_blur(_files(spark, base), radius)


def pixel_features(spark: SparkSession, base: str) -> DataFrame:
    """The raw samples of every decodable image at its own size."""
    return im.pixel_features(_files(spark, base))


def extract_pixel_features(spark: SparkSession, base: str) -> DataFrame:
    """23,040 values per colour image after a Lanczos resize to 96x80, labelled by class directory."""
    p = im.resized_pixel_features(_files(spark, base), 96, 80)
    label = F.coalesce(*[F.when(F.col("class") == k, F.lit(v)) for k, v in CLASS_LABELS.items()])
    return p.withColumn("label", label).select("path", "key", "class", "label", "n", "features", "error")


def build_image_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw, grey, blurred and grey-blurred variants of each image after one resize."""
    return im.image_variants(_files(spark, base))


def train_pixel_model(spark: SparkSession, base: str, seed: int = SEED, solver: str = "lbfgs",
                      reg_param: float = 0.1, model_path: str | None = None) -> DataFrame:
    """Bird-versus-park logistic model on 96x80 pixel features (values scaled to 0-1),
    split 70/30 by a seeded digest of the key; accuracy per split.

    ``lbfgs`` (default): L-BFGS with an L2 penalty ``reg_param`` on standardised
    features. ``one_step``: a single full-batch gradient step from zero,
    w = mean((y - 0.5) x). The pixels are kept as bytes while the model is fitted.
    """
    if solver not in ("lbfgs", "one_step"):
        raise ValueError(f"unknown solver: {solver!r}")
    p = extract_pixel_features(spark, base).filter(F.col("error").isNull() & F.col("label").isNotNull())
    split = F.when(F.pmod(digest_split_value(seed, F.col("key")), F.lit(100)) < 70, F.lit("train")).otherwise(F.lit("test"))
    rows = mo.ByteRows(p.select("features", "label", split.alias("split")), raw.WIDTHS["pixels"])
    try:
        labels = rows.scored(np.zeros(rows.width), 0.0).filter(F.col("split") == "train")
        n = mo.require_two_classes(labels)
        w, b = rows.fit(reg_param) if solver == "lbfgs" else (-rows.loss(np.zeros(rows.width), 0.0)[2:] / n, 0.0)
        scored = stored_once(rows.scored(w, b), "pixel-scores")
    finally:
        rows.release()
    if model_path:
        mo.save_linear_model(spark, model_path, (w / 255).tolist(), b, 0.5)  # saved models take values 0-255
    return mo.split_metrics(scored).select("split", "rows", "accuracy")


def shard_keys(spark: SparkSession, base: str) -> DataFrame:
    """Shard (0-9) and parity of each file from the last digit of its name."""
    return fl.shard_keys(_files(spark, base))


def label_by_filename(spark: SparkSession, base: str) -> DataFrame:
    """Label 1.0 for files whose name starts with 'pos', else 0.0."""
    return fl.label_by_filename(_files(spark, base))


def duplicate_image_content(spark: SparkSession, base: str) -> DataFrame:
    """Groups of files with identical bytes, flagging groups across classes."""
    return fl.duplicate_image_content(_files(spark, base))


def resolve_reviews(spark: SparkSession, base: str) -> DataFrame:
    """One cleanliness label per reviewed image, with review and conflict counts."""
    return fl.resolve_reviews(read_table(spark, base, "image_reviews"), _files(spark, base))


def filter_clean_images(spark: SparkSession, base: str) -> DataFrame:
    """Learn cleanliness from hand reviews (L2 logistic, C = 1, features hist and
    log(1 + length)) and score every unreviewed image."""
    files = _files(spark, base)
    hist = im.colour_histograms(files)
    labels = fl.latest_reviews(read_table(spark, base, "image_reviews")).select(
        F.col("image_key").alias("key"), F.col("clean").cast("double").alias("label"))
    feats = hist.withColumn("features", F.concat("hist", F.array(F.log1p(F.col("length").cast("double")))))
    labelled = feats.join(labels, "key", "left").persist()
    train = labelled.filter(F.col("label").isNotNull() & F.col("error").isNull())
    w, b = mo.fit_logistic_l2(train, c=1.0)
    todo = labelled.filter(F.col("label").isNull())
    scored = mo.score(todo.filter(F.col("error").isNull()), w, b)
    bad = todo.filter(F.col("error").isNotNull()).select("path", F.lit(None).cast("double").alias("probability"))
    out = scored.select("path", "probability").unionByName(bad)
    return out.select("path", "probability", F.coalesce(F.col("probability") > 0.5, F.lit(False)).alias("keep"))


def detect_keypoints(spark: SparkSession, base: str) -> DataFrame:
    """One row per keypoint (path, x, y, response, angle) plus the image's keypoint count."""
    k = im.keypoints(_files(spark, base))
    return k.select("path", "key", F.size("keypoints").alias("count"), F.explode("keypoints").alias("p")).select(
        "path", "key", "count", "p.x", "p.y", "p.response", "p.angle")


def describe_keypoints(spark: SparkSession, base: str) -> DataFrame:
    """A 32-byte binary descriptor per detected keypoint of each image."""
    k = im.keypoints(_files(spark, base), describe=True)
    return k.select("path", "key", F.explode("keypoints").alias("p")).select(
        "path", "key", "p.x", "p.y", "p.response", "p.angle", "p.descriptor")


def top_keypoints(spark: SparkSession, base: str, k: int = 10, threshold: float | None = None) -> DataFrame:
    """The k strongest keypoints per image, or all whose response exceeds ``threshold``."""
    kp = im.keypoints(_files(spark, base))
    if threshold is not None:
        kept = F.filter("keypoints", lambda p: p["response"] > threshold)
    else:
        kept = im.strongest(F.col("keypoints"), k)
    return kp.select("path", "key", F.posexplode(kept).alias("rank", "p")).select(
        "path", "key", (F.col("rank") + 1).alias("rank"), "p.x", "p.y", "p.response", "p.angle")


def keypoint_features(spark: SparkSession, base: str) -> DataFrame:
    """1,600 values per image from its 50 strongest keypoint descriptors."""
    return im.keypoint_features(_files(spark, base))


def write_clean_set(kept: DataFrame, files: DataFrame, path: str) -> None:
    """Write the image files predicted clean (keep = true), bytes included, one folder per class."""
    clean = files.join(kept.filter(F.col("keep")).select("path", "probability"), "path")
    clean.withColumn("class", parent_dir(F.col("path"))).write.mode("errorifexists").partitionBy("class").parquet(path)


def image_holdout_accuracy(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """End to end from image files: colour histograms, bird/park labels from the class
    directory, a seeded 70/30 split by key, an L2 logistic model (C = 1, with
    intercept) fitted by distributed Newton steps on the train split, then per split
    the rows, accuracy and the share predicted 'bird'. Files that fail extraction are
    left out and counted per split."""
    h = im.colour_histograms(_files(spark, base))
    label = F.coalesce(*[F.when(F.col("class") == k, F.lit(v)) for k, v in CLASS_LABELS.items()])
    split = F.when(F.pmod(digest_split_value(seed, F.col("key")), F.lit(100)) < 70, F.lit("train")).otherwise(F.lit("test"))
    rows = h.select("key", label.alias("label"), F.col("hist").alias("features"), "error", split.alias("split")) \
        .filter(F.col("label").isNotNull()).persist()
    good = rows.filter(F.col("error").isNull())
    w, b = mo.fit_logistic_l2(good.filter(F.col("split") == "train"), c=1.0)
    scored = mo.score(good, w, b).withColumn(
        "class_name", F.when(F.col("prediction") == 1.0, F.lit("bird")).otherwise(F.lit("park")))
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("class_name") == "bird").cast("double")).alias("bird_share"))
    rejected = rows.groupBy("split").agg(F.count_if(F.col("error").isNotNull()).alias("rejected"))
    return metrics.join(rejected, "split", "full").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "accuracy", "bird_share",
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))
