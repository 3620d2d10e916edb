"""File-listing jobs that need no pixels: shard keys, file-name labels, duplicate
content and hand-review resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.functions.paths import base_name, parent_dir, stem


def utf8_byte_sum(c):
    """Sum of the UTF-8 byte values of a string, computed JVM-side."""
    b = F.encode(c, "UTF-8")
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(b), F.lit(1))),
                       F.lit(0).cast("bigint"),
                       lambda acc, i: acc + F.when(F.length(b) >= i, F.conv(F.hex(F.substring(b, i, 1)), 16, 10)
                                                   .cast("bigint")).otherwise(F.lit(0).cast("bigint")))


def shard_keys(files: DataFrame, shards: int = 10) -> DataFrame:
    """Shard by the last digit of the name's stem, else by the UTF-8 byte sum mod ``shards``."""
    key = base_name(F.col("path"))
    k = files.select("path", key.alias("key"))
    digit = F.regexp_extract(stem(F.col("key")), r"([0-9])$", 1)
    by_digit = digit != ""
    shard = F.when(by_digit, digit.cast("int")).otherwise(F.pmod(utf8_byte_sum(F.col("key")), F.lit(shards)).cast("int"))
    return k.select("path", "key", shard.alias("shard"), F.pmod(shard, F.lit(2)).cast("int").alias("parity"),
                    by_digit.alias("by_digit"))


def label_by_filename(files: DataFrame, prefix: str = "pos") -> DataFrame:
    key = base_name(F.col("path"))
    return files.select("path", key.alias("key"),
                        F.when(key.startswith(prefix), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"))


def duplicate_image_content(files: DataFrame) -> DataFrame:
    """Groups of non-empty files with identical bytes.

    Files are grouped on (md5, sha-256, length) of their content, so only digests
    are shuffled, never the bytes themselves.
    """
    d = files.filter(F.col("length") > 0).select(
        "path", F.md5("content").alias("digest"), F.sha2("content", 256).alias("sha"), F.length("content").alias("n_bytes"),
        parent_dir(F.col("path")).alias("class"))
    g = d.groupBy("digest", "sha", "n_bytes").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("path")).alias("paths"),
        F.array_sort(F.collect_set("class")).alias("classes"))
    return g.filter(F.col("n") >= 2).select("digest", "n", "paths", "classes", (F.size("classes") > 1).alias("cross_class"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per image key: the latest label by (reviewed_at, review_id), review count and conflict flag."""
    return reviews.groupBy("image_key").agg(
        F.max_by("clean", F.struct("reviewed_at", "review_id")).alias("clean"),
        F.count(F.lit(1)).alias("reviews"),
        (F.min("clean") != F.max("clean")).alias("conflict"))


def resolve_reviews(reviews: DataFrame, files: DataFrame) -> DataFrame:
    per_key = files.select(base_name(F.col("path")).alias("image_key")).groupBy("image_key").agg(
        F.count(F.lit(1)).alias("matched"))
    out = latest_reviews(reviews).join(per_key, "image_key", "left")
    return out.select("image_key", "clean", "reviews", "conflict", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))
