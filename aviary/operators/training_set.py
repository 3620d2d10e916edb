"""From planned photos to training examples: which pictures were stored, which have features,
and which of these make one clear, clean example."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.functions.paths import stem
from aviary.functions.text import empty_to_null
from aviary.operators.catalog import keep_first, project_catalog
from aviary.operators.features import CLASS_LABELS, with_split
from aviary.operators.fetch import brought_picture
from aviary.sources.writers import write_images

STAGES = ["planned", "stored", "featured", "usable"]


def download_log(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    """What became of each planned photo (photo_id, category, url): stored, failed or unfetched.

    A fetch is good if its status is 200 and its bytes start as a JPEG or PNG does; the latest
    good one counts, whatever came later. ``fetch_id`` names it. Only digests of the pictures
    are moved, not the pictures.
    """
    picture = F.struct("fetched_at", "fetch_id", F.length("content").cast("bigint").alias("length"), F.md5("content").alias("md5"))
    tried = fetches.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"), F.max(F.when(brought_picture(), picture)).alias("kept"))
    status = F.when(F.col("kept").isNotNull(), "stored").when(F.col("attempts").isNotNull(), "failed").otherwise("unfetched")
    return plan.select("photo_id", "category", "url").join(tried, "url", "left").select(
        "photo_id", "category", F.concat("category", F.lit("/"), F.col("photo_id").cast("string"), F.lit(".jpg")).alias("file_name"),
        status.alias("status"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "kept.length", "kept.md5", "kept.fetch_id")


def store_pictures(log: DataFrame, fetches: DataFrame, directory: str) -> None:
    """Write the picture of every stored photo in ``log`` as ``<directory>/<category>/<photo id>.jpg``."""
    names = log.filter(F.col("status") == "stored").select("fetch_id", "category", F.substring_index("file_name", "/", -1).alias("key"))
    write_images(fetches.select("fetch_id", "content").join(names, "fetch_id"), directory, folder_col="category")


def picture_credits(stored: DataFrame, split: DataFrame) -> DataFrame:
    """What has to be named with each stored photo, and whether its licence allows its use.

    ``split`` are the fields of all dump lines. Allowed are licences whose name starts with 'Attribution',
    as all Creative Commons licences do.
    """
    lines = project_catalog(split.filter(F.col("reason").isNull()), license_url=empty_to_null(F.get("f", 16)))
    allowed = F.coalesce(F.lower(F.trim("license")).startswith("attribution"), F.lit(False)).alias("allowed")
    photos = keep_first(split, lines).join(stored.select("photo_id", F.col("file_name").alias("stored_as")), "photo_id")
    return photos.select("photo_id", F.col("stored_as").alias("file_name"), allowed, F.coalesce("user_nick", "user_id").alias("author"),
                         "title", "license", "license_url", "page_url")


def training_examples(valid: DataFrame, reviews: DataFrame, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """One row per picture key of the valid histogram rows, with its outcome.

    ``both_classes``: its rows carry both labels; ``unclean``: the latest review of a picture of that
    name, whatever its extension, says so; else ``used``, with label and features of its first row.
    """
    first = F.min(F.struct("file_name", "line_no", "label", "features"))
    keys = valid.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), first.alias("first"),
                                    (F.min("label") != F.max("label")).alias("both"))
    latest = reviews.groupBy(stem(F.col("image_key")).alias("name")).agg(F.max_by("clean", F.struct("reviewed_at", "review_id")).alias("clean"))
    outcome = F.when(F.col("both"), "both_classes").when(F.col("clean") == 0, "unclean").otherwise("used")
    judged = keys.withColumn("name", stem(F.col("key"))).join(latest, "name", "left").withColumn("outcome", outcome)
    used = F.col("outcome") == "used"
    return with_split(judged, seed, train_percent).select(
        "key", "outcome", "copies", "split", F.when(used, F.col("first.label")).alias("label"),
        F.when(used, F.col("first.features")).alias("features"))


def write_training_set(examples: DataFrame, path: str, dropped_path: str) -> None:
    """Write the used examples by split, and the dropped keys with their reason."""
    examples.filter(F.col("outcome") == "used").drop("outcome").write.mode("errorifexists").partitionBy("split").parquet(path)
    examples.filter(F.col("outcome") != "used").select("key", F.col("outcome").alias("reason"), "copies") \
        .write.mode("errorifexists").parquet(dropped_path)


def corpus_funnel(log: DataFrame, examples: DataFrame) -> DataFrame:
    """Per class, how many planned photos were stored, have features and make a usable example of that class."""
    spark = log.sparkSession
    labels = spark.createDataFrame(list(CLASS_LABELS.items()), "category string, wanted double")
    photos = log.withColumn("key", F.concat(F.col("photo_id").cast("string"), F.lit(".jpg"))) \
        .join(examples.select("key", "outcome", "label"), "key", "left").join(labels, "category")
    reached = [F.lit(True), F.col("status") == "stored"]
    reached.append(reached[-1] & F.col("outcome").isNotNull())
    reached.append(reached[-1] & (F.col("outcome") == "used") & (F.col("label") == F.col("wanted")))
    counts = photos.groupBy("category").agg(*[F.count_if(r).alias(name) for r, name in zip(reached, STAGES)])
    stages = F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(name).alias("name"), F.coalesce(name, F.lit(0)).cast("bigint").alias("photos"))
                       for i, name in enumerate(STAGES, 1)])
    return labels.join(counts, "category", "left").select("category", "planned", F.inline(stages)).select(
        "category", "stage", "name", "photos", F.try_divide(F.col("photos").cast("double"), F.col("planned")).alias("share"))
