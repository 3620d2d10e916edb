"""Choosing which model to release: candidates compared on the same held-out pictures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.operators import models as mo
from aviary.operators import raw_images as raw
from aviary.session import ship_package, stored_once

MODELS_AT_ONCE = 256  # models that are sent to the executors together: 47 MB at most
PICTURES_AT_ONCE = 256  # pictures that a task judges together
#: The numbers in which the features of each method are stored; resized pixels are whole numbers up to 255.
PACKED = {"histogram": np.float64, "pixels": np.uint8}
NEW = "new"
#: A model's name, weights, intercept and threshold.
Model = tuple[str, list[float], float, float]


def usable_models(saved: DataFrame) -> DataFrame:
    """Saved models whose weights are whole and fit the features of a picture."""
    fit = mo.check_models(saved).filter(F.col("usable") & F.col("num_features").isin(*raw.WIDTHS.values())).select("model_id")
    return saved.join(fit, "model_id", "left_semi")


def packed_features(pictures: DataFrame) -> DataFrame:
    """(label, histogram, pixels) of colour ``pictures``, the features as bytes, see ``PACKED``."""
    @F.pandas_udf(", ".join(f"{method} binary" for method in PACKED))
    def pack(images: pd.DataFrame) -> pd.DataFrame:
        rows = zip(*(images[c] for c in ("data", "height", "width", "nChannels")))
        return pd.DataFrame([[raw.features(*image, method).astype(kind).tobytes() for method, kind in PACKED.items()] for image in rows], columns=list(PACKED))

    return pictures.select("label", pack("image").alias("f")).select("label", "f.*")


def count_right(pictures: DataFrame, models: Iterable[Model]) -> dict[str, int]:
    """For how many colour ``pictures`` (image, label) each model names the right class.

    Each picture is decoded once, however many models there are, and its features are stored. They are then read once
    for ``MODELS_AT_ONCE`` models; a task returns one number for each of them.
    """
    spark = pictures.sparkSession
    ship_package(spark)
    method_of = {width: method for method, width in raw.WIDTHS.items()}
    models, right, stored = iter(models), Counter(), None
    while some := list(islice(models, MODELS_AT_ONCE)):
        if stored is None:
            stored = stored_once(packed_features(pictures), "test-pictures")
        right.update({name: 0 for name, *_ in some})
        groups = []
        for width in sorted({len(weights) for _, weights, *_ in some}):
            names, weights, *limits = zip(*(m for m in some if len(m[1]) == width))
            groups.append((method_of[width], names, np.array(weights, float).T, *(np.array(v, float) for v in limits)))
        sent = spark.sparkContext.broadcast(groups)

        def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = Counter()
            for batch in batches:
                for start in range(0, len(batch), PICTURES_AT_ONCE):
                    part = batch[start:start + PICTURES_AT_ONCE]
                    bird = part["label"].to_numpy()[:, None] == 1
                    for method, names, weights, intercepts, thresholds in sent.value:
                        x = np.frombuffer(b"".join(part[method]), PACKED[method]).reshape(len(part), -1).astype(float)
                        is_bird = 1 / (1 + np.exp(-np.clip(x @ weights + intercepts, -700, 700))) > thresholds
                        counts.update(dict(zip(names, (is_bird == bird).sum(axis=0).tolist())))
            if counts:
                yield pd.DataFrame({"model": list(counts), "right": list(counts.values())})

        found = stored.select("label", *(method for method, *_ in groups)).mapInPandas(judge, "model string, right long")
        right.update({r["model"]: r["right"] for r in found.groupBy("model").agg(F.sum("right").alias("right")).collect()})
        sent.destroy()
    return dict(right)


def choose(right: dict[str, int], test_images: int, saved: DataFrame) -> DataFrame:
    """(model, test_images, accuracy, released): the most accurate model is released.

    Among equals the latest saved one stays; a new model has to be better than all others. Without test images none is released.
    """
    spark = saved.sparkSession
    counted = spark.createDataFrame([(name, test_images, n / test_images if test_images else None) for name, n in right.items()],
                                    "model string, test_images long, accuracy double")
    ages = saved.select(F.col("model_id").cast("string").alias("model"), F.struct("saved_at", "model_id").alias("age"))
    rated = counted.join(ages, "model", "left")
    best = rated.filter("accuracy is not null").agg(F.max_by("model", F.struct("accuracy", "age")).alias("best"))
    return rated.join(F.broadcast(best), F.col("model") == F.col("best"), "left").select(
        "model", "test_images", "accuracy", F.col("best").isNotNull().alias("released"))
