"""Text search in photos by an index of character triples.

A text holds a phrase only if it holds each three characters of it in a row. The index lists the photos of each
such triple, which leaves few photos whose texts have to be looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.operators.photos import matches_search
from aviary.sources.writers import once

FIELDS = ("title", "description", "user_tags")
PARTS = 256  # folders of the index; a search reads one for each triple at most


def triples(text: Column) -> Column:
    """Every three characters in a row of a lower-cased text; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit("(?s)(?=(.{3}))"), F.lit(1)), F.array().cast("array<string>"))


def part_of(triple: Column) -> Column:
    return F.pmod(F.xxhash64(triple), F.lit(PARTS)).cast("int")


def write_text_index(catalog: DataFrame, path: str) -> None:
    """Write (triple, photo_id) in folders by triple, unless ``path`` exists.

    The rows are cut into ranges of both columns, so the photos of a triple that most texts hold lie in many files.
    """
    every = F.array_distinct(F.concat(*map(triples, FIELDS)))
    rows = catalog.select("photo_id", F.explode(every).alias("triple")).withColumn("part", part_of(F.col("triple")))
    rows = rows.repartitionByRange("part", "triple", "photo_id").sortWithinPartitions("part", "triple", "photo_id")
    once(catalog.sparkSession, path, lambda aside: rows.write.partitionBy("part").parquet(aside))


def read_text_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("triple string, photo_id long, part int").parquet(path)


def candidates(index: DataFrame, text: str) -> DataFrame:
    """(photo_id) of the photos that hold all triples of ``text``, which needs three characters or more."""
    lower = text.lower()
    wanted = sorted({lower[i : i + 3] for i in range(len(lower) - 2)})
    if not wanted:
        raise ValueError("an indexed search needs three characters or more")
    parts = [r[0] for r in index.sparkSession.createDataFrame([(w,) for w in wanted], "triple string").select(part_of(F.col("triple"))).distinct().collect()]
    found = index.filter(F.col("part").isin(parts) & F.col("triple").isin(wanted))
    held = found.groupBy("photo_id").agg(F.size(F.collect_set("triple")).alias("held"))  # a photo may be listed twice
    return held.filter(F.col("held") == len(wanted)).select("photo_id")


def search_texts(catalog: DataFrame, index: DataFrame, text: str) -> DataFrame:
    """Photos whose title, description or tags hold ``text`` in any case, as ``search_photos`` finds them.

    The index proposes photos, and each is checked. Shorter texts than three characters are searched without it.
    """
    photos = catalog if len(text.lower()) < 3 else catalog.join(candidates(index, text), "photo_id", "left_semi")
    return photos.filter(matches_search(text=text)).select("photo_id", "user_id", "date_uploaded", "title")
