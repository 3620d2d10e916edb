"""Model features and scores of raw image files, read by Spark's own image source (JPEG, PNG, GIF, BMP)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.functions import imaging
from aviary.functions.paths import base_name
from aviary.session import ship_package

PIXEL_SIZE = (96, 80)
#: Number of features by method, as the training jobs make them.
WIDTHS = {"histogram": 64, "pixels": PIXEL_SIZE[0] * PIXEL_SIZE[1] * 3}
#: Numbers by which users choose the features.
METHODS = {1: "pixels", 2: "histogram"}


def features(data: bytes, height: int, width: int, channels: int, method: str) -> np.ndarray:
    """Colour shares, or resized pixels from 0 to 255, of a raster with its channels in the order blue, green, red."""
    if channels not in (3, 4):
        raise imaging.DecodeError("not a colour image" if channels > 0 else "not a readable image")
    rgb = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(height, width, channels)[:, :, 2::-1])
    if method == "histogram":
        return np.asarray(imaging.colour_histogram(rgb), float)
    return imaging.resize_antialias(rgb, *PIXEL_SIZE).reshape(-1).astype(float)


def read_pictures(spark: SparkSession, path: str) -> DataFrame:
    """The decoded ``image`` of the file at ``path``, or of each file in the folder and those below it.

    Spark plans at most 32 files for a task, however small they are, so many tasks are put together.
    """
    files = spark.read.format("image").option("recursiveFileLookup", True).load(path)
    planned = files.rdd.getNumPartitions()
    tasks = max(4 * spark.sparkContext.defaultParallelism, planned // 8)
    return files.coalesce(tasks) if planned > tasks else files


def file_features(spark: SparkSession, path: str, method: str) -> DataFrame:
    """(path, key, features, error) for the image file or folder of them at ``path``.

    Files that hold no colour image have an error and no features.
    """
    ship_package(spark)

    @F.pandas_udf("features array<double>, error string")
    def of_image(images: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for data, *shape in zip(images["data"], images["height"], images["width"], images["nChannels"]):
            try:
                rows.append((features(data, *shape, method).tolist(), None))
            except imaging.DecodeError as exc:
                rows.append((None, str(exc)))
        return pd.DataFrame(rows, columns=["features", "error"])

    files = read_pictures(spark, path)
    found = files.select(F.col("image.origin").alias("path"), of_image("image").alias("found"))
    return found.select("path", base_name(F.col("path")).alias("key"), "found.*")


def score_files(spark: SparkSession, path: str, models: dict[int, tuple[list[float], float, float] | None]) -> DataFrame:
    """(path, key, method, probability, threshold, error) of each image file at ``path`` for each numbered method.

    ``models`` gives each method's weights, intercept and threshold; without a model, as for files
    that hold no colour image, the probability is null and the error says why. Each file is decoded once.
    """
    for method, model in models.items():
        if method not in METHODS:
            raise ValueError(f"unknown feature method: {method!r}")
        if model and len(model[0]) != WIDTHS[METHODS[method]]:
            raise ValueError(f"model has {len(model[0])} features; method {method} needs {WIDTHS[METHODS[method]]}")
    ship_package(spark)
    known = {m: (np.array(model[0], float), *model[1:]) if model else None for m, model in models.items()}

    def score(image: tuple, method: int) -> dict:
        row = {"method": method, "probability": None, "threshold": None, "error": None}
        try:
            x = features(*image, METHODS[method])
            if known[method] is None:
                return row | {"error": "no usable model"}
            weights, intercept, threshold = known[method]
            return row | {"probability": float(1 / (1 + np.exp(-np.clip(weights @ x + intercept, -700, 700)))), "threshold": threshold}
        except imaging.DecodeError as exc:
            return row | {"error": str(exc)}

    @F.pandas_udf("array<struct<method int, probability double, threshold double, error string>>")
    def of_image(images: pd.DataFrame) -> pd.Series:
        rows = zip(*(images[c] for c in ("data", "height", "width", "nChannels")))
        return pd.Series([[score(image, method) for method in known] for image in rows], dtype=object)

    files = read_pictures(spark, path)
    scored = files.select(F.col("image.origin").alias("path"), F.explode(of_image("image")).alias("s"))
    return scored.select("path", base_name(F.col("path")).alias("key"), "s.*")
