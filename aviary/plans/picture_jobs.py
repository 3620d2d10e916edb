"""Jobs that follow pictures from the download plan to the training set, and out of the tables again.

Those that store files write to ``folder``, which must be new unless the job says otherwise; by default it is a
fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.operators import images as im
from aviary.operators import models as mo
from aviary.operators import raw_images as raw
from aviary.operators import release
from aviary.operators import takedowns as td
from aviary.operators import training_set as ts
from aviary.functions.paths import base_name, parent_dir
from aviary.operators.catalog import split_dump
from aviary.plans.catalog_jobs import download_plan, load_catalog
from aviary.plans.feature_jobs import SEED, TRAIN_PERCENT, parsed_lines
from aviary.operators.features import CLASS_LABELS, valid_rows, with_split
from aviary.session import new_scratch_path, stored_once
from aviary.sources import archives
from aviary.sources.tables import read_table
from aviary.sources.writers import once, write_images, write_once


def build_training_set(spark: SparkSession, base: str) -> DataFrame:
    """One clear and clean example per picture; the others with the reason why they are left out."""
    return ts.training_examples(valid_rows(parsed_lines(spark, base)), read_table(spark, base, "image_reviews"), SEED, TRAIN_PERCENT)


def collect_class_images(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Store the fetched picture of every planned photo under its class, and log how each photo fared.

    Run again into the same ``folder``, it keeps the log and all files, and stores what is missing.
    """
    folder = folder or new_scratch_path(spark, "class-images")
    fetches = read_table(spark, base, "url_fetches")
    write_once(ts.download_log(download_plan(spark, base), fetches), f"{folder}/log")
    log = spark.read.parquet(f"{folder}/log")
    ts.store_pictures(log, fetches, f"{folder}/images")
    return log.drop("fetch_id")


def corpus_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per class, the photos that survive each stage from the download plan to usable examples."""
    return ts.corpus_funnel(ts.download_log(download_plan(spark, base), read_table(spark, base, "url_fetches")),
                            build_training_set(spark, base))


def purge_removed_photos(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write all tables without the photos that were taken down, and count what went."""
    folder = folder or new_scratch_path(spark, "purged")
    td.removed_photos(load_catalog(spark, base), read_table(spark, base, "url_fetches")).write.parquet(f"{folder}/removed")
    removed = spark.read.parquet(f"{folder}/removed")
    tables = {name: read_table(spark, base, name) for name in td.PHOTO_OF}
    td.write_purged(removed, tables, f"{folder}/tables")
    return td.count_removed(removed, tables)


def predict_image_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Name the class of every fetched picture with the newest saved pixel model (method 1) and histogram model (method 2).

    The latest non-empty answer of each URL is stored as a file, and the files are scored.
    """
    folder = folder or new_scratch_path(spark, "fetched-images")
    fetches = read_table(spark, base, "url_fetches")
    full = fetches.filter((F.col("status") == 200) & (F.length("content") > 0))
    latest = full.groupBy("url").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    write_images(fetches.select("fetch_id", "content").join(latest, "fetch_id"), folder, key_col="fetch_id")
    saved = read_table(spark, base, "saved_models")
    scores = raw.score_files(spark, folder, {method: mo.newest_model(saved, raw.WIDTHS[name]) for method, name in raw.METHODS.items()})
    named = latest.join(scores.withColumn("fetch_id", F.col("key").cast("bigint")).drop("key"), "fetch_id")
    answer = F.when(F.col("probability") > F.col("threshold"), "IT'S A BIRD!").when(F.col("probability").isNotNull(), "IT'S A PARK!")
    return named.select("url", "method", F.substring_index("url", "/", -1).alias("key"), "probability", answer.alias("answer"), "error")


def pack_image_archives(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Pack all picture files into few archives per class, and list what can be read back from them."""
    folder = folder or new_scratch_path(spark, "archives")
    archives.write_archives(read_table(spark, base, "image_files").select("path", parent_dir(F.col("path")).alias("class"), "content"), folder)
    return archives.read_archives(spark, folder).select(
        "path", "class", "archive", F.length("content").cast("long").alias("length"), F.md5("content").alias("md5"), "error")


def credit_licensed_images(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The credit that each stored picture needs; those under a Creative Commons licence are written with their credits."""
    folder = folder or new_scratch_path(spark, "licensed-images")
    fetches = read_table(spark, base, "url_fetches")
    log = stored_once(ts.download_log(download_plan(spark, base), fetches).filter(F.col("status") == "stored"), "stored-pictures")
    split = split_dump(read_table(spark, base, "photo_dump"))
    credits = stored_once(ts.picture_credits(log, split), "credits")
    allowed = credits.filter("allowed")
    allowed.write.mode("errorifexists").parquet(f"{folder}/credits")
    ts.store_pictures(log.join(allowed.select("photo_id"), "photo_id", "left_semi"), fetches, f"{folder}/images")
    return credits


def release_best_model(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Train a histogram model on the stored pictures, and release the best of it and all saved models.

    ``folder`` gets the pictures, their features as text by class, the new model, the comparison, and the released
    model as ``released``, from which ``predict_files`` can load it.
    """
    folder = folder or new_scratch_path(spark, "release")
    collect_class_images(spark, base, f"{folder}/pictures")
    pictures = f"{folder}/pictures/images"
    label = lambda path: F.coalesce(*[F.when(parent_dir(path) == name, F.lit(value)) for name, value in CLASS_LABELS.items()])
    found = raw.file_features(spark, pictures, "histogram").filter("error is null")
    found = stored_once(with_split(found.withColumns({"class": parent_dir(F.col("path")), "label": label(F.col("path"))}), SEED, TRAIN_PERCENT), "picture-features")
    once(spark, f"{folder}/features", lambda path: im.write_keyed_features(found.withColumnRenamed("features", "hist"), path))

    new, train = [], found.filter("split = 'train'")
    if train.select("label").distinct().count() == 2:
        once(spark, f"{folder}/new_model", lambda path: mo.save_linear_model(spark, path, mo.fit_logistic_gd(train, steps=100)))
        new = [(release.NEW, *mo.load_linear_model(spark, f"{folder}/new_model"))]
    saved = release.usable_models(read_table(spark, base, "saved_models"))
    named = saved.select(F.col("model_id").cast("string"), "weights", "intercept", "threshold")
    images = raw.read_pictures(spark, pictures).filter(F.col("image.nChannels").isin(3, 4))
    images = with_split(images.select("image", label(F.col("image.origin")).alias("label"), base_name(F.col("image.origin")).alias("key")), SEED, TRAIN_PERCENT)
    by_width = (map(tuple, named.filter(F.size("weights") == width).toLocalIterator()) for width in raw.WIDTHS.values())
    right = release.count_right(images.filter("split = 'test'"), chain(new, *by_width))
    write_once(release.choose(right, found.filter("split = 'test'").count(), saved), f"{folder}/candidates")

    candidates = spark.read.parquet(f"{folder}/candidates")
    if best := candidates.filter("released").first():
        model = new[0] if best["model"] == release.NEW else named.filter(F.col("model_id") == best["model"]).first()
        once(spark, f"{folder}/released", lambda path: mo.save_linear_model(spark, path, *model[1:]))
    return candidates
