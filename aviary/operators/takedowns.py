"""Photos that their owners took down, removed from every table that holds or mentions them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary.functions.paths import base_name


def _leading_id(name: Column) -> Column:
    return F.regexp_extract(name, r"^\d+", 0)


#: Which photo a row of each table belongs to, as text.
PHOTO_OF = {
    "photo_dump": lambda: F.split_part(F.col("line"), F.lit("\t"), F.lit(1)).try_cast("bigint").cast("string"),
    "image_files": lambda: _leading_id(base_name(F.col("path"))),
    "feature_lines": lambda: _leading_id(F.col("line")),
    "favorites": lambda: F.col("photo_id").cast("string"),
    "comments": lambda: F.col("photo_id").cast("string"),
    "memberships": lambda: F.col("photo_id").cast("string"),
    "tag_edits": lambda: F.col("photo_id").cast("string"),
    "image_reviews": lambda: _leading_id(F.col("image_key")),
}


def removed_photos(catalog: DataFrame, fetches: DataFrame) -> DataFrame:
    """Ids of the photos whose download URL was last answered by 404."""
    last = fetches.groupBy("url").agg(F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("status"))
    return catalog.select("photo_id", F.col("download_url").alias("url")).join(last.filter(F.col("status") == 404), "url").select("photo_id")


def count_removed(removed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table belong to each removed photo, copies counted."""
    rows = None
    for name in PHOTO_OF:
        part = tables[name].select(PHOTO_OF[name]().alias("photo"), F.lit(name).alias("table"))
        rows = part if rows is None else rows.unionByName(part)
    found = rows.join(removed.withColumn("photo", F.col("photo_id").cast("string")), "photo")
    return found.groupBy("photo_id").agg(*[F.count_if(F.col("table") == name).alias(name) for name in PHOTO_OF])


def write_purged(removed: DataFrame, tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table without the removed photos' rows to ``<folder>/<name>.parquet``; no table may exist there yet."""
    gone = removed.select(F.col("photo_id").cast("string").alias("removed_photo"))
    for name, photo in PHOTO_OF.items():
        tables[name].join(gone, photo() == F.col("removed_photo"), "left_anti").write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
