"""Where a model goes wrong: its errors by what is known of the pictures' photos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.functions.joins import broadcast_if_small
from aviary.functions.text import normalize_tag
from aviary.operators.photos import LIST_CATEGORY

FACETS = ("user_id", "capture_device")


def error_breakdown(scored: DataFrame, catalog: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """(facet, value, rows, errors, error_rate) of ``scored`` rows (key, label, prediction).

    Facets are ``all``, the photo's owner and camera, and each bird or park name among its tags. A picture's
    photo is the one whose id is the key without ``.jpg``; rows without one, and photos without a value, count
    under null. Rows are added up by key before they meet the catalogue, so a picture with many rows moves as one.
    """
    wrong = ~F.col("prediction").eqNullSafe(F.col("label"))
    pictures = scored.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("errors"))
    photos = catalog.select(F.concat(F.col("photo_id").cast("string"), F.lit(".jpg")).alias("key"), *FACETS,
                            F.array_distinct(F.transform("tags", normalize_tag)).alias("tags"))
    names = vocab_terms.filter(F.col("list_name").isin(*LIST_CATEGORY)).select(F.lower(F.trim("term")).alias("tag")).filter("tag != ''").distinct()
    tagged = pictures.join(photos, "key", "left").select("key", "rows", "errors", *FACETS, F.explode_outer("tags").alias("tag"))
    named = tagged.join(broadcast_if_small(names.withColumn("name", F.col("tag"))), "tag", "left") \
        .groupBy("key", "rows", "errors", *FACETS).agg(F.collect_set("name").alias("names"))
    pair = lambda facet, value: F.struct(F.lit(facet).alias("facet"), value.cast("string").alias("value"))
    own_names = F.when(F.size("names") > 0, F.col("names")).otherwise(F.array(F.lit(None).cast("string")))
    pairs = F.concat(F.array(pair("all", F.lit(None)), *(pair(f, F.col(f)) for f in FACETS)), F.transform(own_names, lambda n: pair("name", n)))
    return named.select("rows", "errors", F.inline(pairs)).groupBy("facet", "value").agg(
        F.sum("rows").alias("rows"), F.sum("errors").alias("errors")).withColumn("error_rate", F.col("errors") / F.col("rows"))
