"""Searches, facets, tag statistics and rankings over the photo catalogue."""

from __future__ import annotations

import calendar
import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviary.functions.joins import broadcast_if_small
from aviary.functions.partitioning import global_positions
from aviary.functions.text import normalize_tag, plus_to_space


def _lower_trim_tags(tags: Column) -> Column:
    """Decoded tags trimmed and lower-cased, empty ones dropped, distinct, order kept."""
    return F.array_distinct(F.filter(F.transform(tags, lambda t: F.lower(F.trim(t))), lambda t: t != ""))


def utc_instant(text: str) -> Column:
    """The instant of a 'yyyy-MM-dd[ HH:mm:ss]' text read as UTC, whatever the session time zone."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text.strip() else "%Y-%m-%d"
    seconds = calendar.timegm(dt.datetime.strptime(text.strip(), fmt).timetuple())
    return F.timestamp_seconds(F.lit(seconds))


def has_tag(pattern: str = "bird,", mode: str = "regex") -> Column:
    """Whether a catalogue row is a photo (not a video) whose tag text matches ``pattern``.

    ``regex``: an unanchored, case-sensitive regex search in the raw user_tags text.
    ``exact``: a tag equal to ``pattern``.
    """
    if mode == "regex":
        hit = F.col("user_tags").rlike(pattern)
    elif mode == "exact":
        hit = F.array_contains(F.col("tags"), pattern)
    else:
        raise ValueError(f"unknown tag match mode: {mode!r}")
    return (F.col("media_type") == "photo") & F.coalesce(hit, F.lit(False))


def filter_photos_by_tag(catalog: DataFrame, pattern: str = "bird,", mode: str = "regex") -> DataFrame:
    """Photos (not videos) whose tag text matches ``pattern``, see ``has_tag``."""
    return catalog.filter(has_tag(pattern, mode)).select("photo_id", "user_id", "download_url")


def matches_search(owner=None, tags=None, tag_mode: str = "all", text=None,
                   min_upload=None, max_upload=None, min_taken=None, max_taken=None,
                   license=None, media_type=None) -> Column:
    """Whether a catalogue row meets all given predicates; a null field fails its predicate."""
    preds = []
    if owner is not None:
        preds.append(F.col("user_id") == F.lit(owner))
    if tags:
        wanted = F.array(*[F.lit(t.strip().lower()) for t in tags])
        have = F.transform(F.col("tags"), F.lower)
        if tag_mode == "all":
            preds.append(F.size(F.array_except(wanted, have)) == 0)
        elif tag_mode == "any":
            preds.append(F.arrays_overlap(have, wanted))
        else:
            raise ValueError(f"unknown tag_mode: {tag_mode!r}")
    if text is not None:
        needle = F.lit(text.lower())
        preds.append(F.coalesce(F.contains(F.lower("title"), needle), F.lit(False))
                     | F.coalesce(F.contains(F.lower("description"), needle), F.lit(False))
                     | F.coalesce(F.contains(F.lower("user_tags"), needle), F.lit(False)))
    if min_upload is not None:
        preds.append(F.col("date_uploaded") >= utc_instant(min_upload))
    if max_upload is not None:
        preds.append(F.col("date_uploaded") < utc_instant(max_upload))
    if min_taken is not None:
        preds.append(F.col("date_taken") >= F.lit(min_taken).cast("timestamp_ntz"))
    if max_taken is not None:
        preds.append(F.col("date_taken") < F.lit(max_taken).cast("timestamp_ntz"))
    if license is not None:
        preds.append(F.col("license") == F.lit(license))
    if media_type is not None:
        preds.append(F.col("media_type") == F.lit(media_type))
    return functools.reduce(lambda both, p: both & F.coalesce(p, F.lit(False)), preds, F.lit(True))


def search_photos(catalog: DataFrame, **predicates) -> DataFrame:
    """Catalogue rows that meet all ``predicates`` of ``matches_search``."""
    return catalog.filter(matches_search(**predicates)).select("photo_id", "user_id", "date_uploaded", "title")


def photo_locations(catalog: DataFrame) -> DataFrame:
    """Latitude/longitude when both are present and in range, else nulls."""
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    ok = F.coalesce(ok, F.lit(False))
    return catalog.select(
        "photo_id",
        F.when(ok, F.col("latitude")).alias("latitude"),
        F.when(ok, F.col("longitude")).alias("longitude"),
        F.when(ok, F.col("accuracy")).alias("accuracy"),
        ok.alias("has_location"),
    )


FACET_FIELDS = ["media_type", "license", "capture_device", "upload_year"]


def facet_pairs() -> Column:
    """All (facet, value) pairs of a catalogue row; each distinct lower-cased tag is one.

    The upload year is the UTC year, independent of the session time zone.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("date_uploaded") / 86400).cast("int"))).cast("string")
    values = {name: year if name == "upload_year" else F.col(name) for name in FACET_FIELDS}
    scalar = F.array(*[F.struct(F.lit(name).alias("facet"), value.alias("value")) for name, value in values.items()])
    tags = F.transform(F.array_distinct(F.transform(F.col("tags"), F.lower)), lambda t: F.struct(F.lit("tag").alias("facet"), t.alias("value")))
    return F.concat(scalar, tags)


def facet_counts(catalog: DataFrame) -> DataFrame:
    """Photo counts per (facet, value), one pass: each photo emits its facet pairs,
    then a partially aggregated group-by counts them (hot values combine map-side)."""
    pairs = catalog.select(F.explode(facet_pairs()).alias("p")).select("p.facet", "p.value")
    return pairs.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("count"))


def photo_tags(catalog: DataFrame) -> DataFrame:
    """(photo_id, user_id, tag) with tags trimmed, lower-cased, non-empty and distinct per photo."""
    return catalog.select("photo_id", "user_id", F.explode(_lower_trim_tags(F.col("tags"))).alias("tag"))


def user_tag_counts(catalog: DataFrame) -> DataFrame:
    """Each owner's distinct tags with photo counts and a 1-based rank (count desc, tag asc).

    The tags of all owners are numbered in one order and an owner's rank counts from the
    owner's first, so no task has to hold all tags of one owner.
    """
    counts = photo_tags(catalog).groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("count"))
    placed = global_positions(counts.withColumn("_most_first", -F.col("count")), ["user_id", "_most_first", "tag"])
    first = placed.groupBy(F.col("user_id").alias("_owner")).agg(F.min("position").alias("_first"))
    ranked = placed.join(first, F.col("user_id").eqNullSafe(F.col("_owner")))
    return ranked.select("user_id", "tag", "count", (F.col("position") - F.col("_first") + 1).cast("int").alias("rank"))


def related_tags(catalog: DataFrame, top: int = 10) -> DataFrame:
    """Top co-occurring tags per tag.

    Pairs come from each photo's own tag list (bounded by the line), and the
    pair counts are partially aggregated before the shuffle.
    """
    t = F.col("t")
    per_photo = catalog.select(_lower_trim_tags(F.col("tags")).alias("t")).filter(F.size(t) > 1)
    pairs = per_photo.select(F.explode(F.flatten(F.transform(
        t, lambda a: F.transform(F.filter(t, lambda b: b != a), lambda b: F.struct(a.alias("tag"), b.alias("related")))
    ))).alias("p")).select("p.tag", "p.related")
    co = pairs.groupBy("tag", "related").agg(F.count(F.lit(1)).alias("co"))
    w = Window.partitionBy("tag").orderBy(F.desc("co"), F.asc("related"))
    return co.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)


def approx_tag_popularity(catalog: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct photos and owners per tag from mergeable HLL sketches.

    Sketches combine map-side, so a tag on a third of all photos never gathers its
    ids in one task. Small counts stay exact in the sketch's coupon mode.
    """
    pt = photo_tags(catalog)
    return pt.groupBy("tag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("photo_id", lg_config_k)).cast("double").alias("photos"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("owners"),
    )


def user_photo_stats(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per known user: photo count and earliest upload and taken dates.

    The catalogue is aggregated per owner before the join, so a prolific owner is
    one pre-combined row, not a skewed join key.
    """
    per_owner = catalog.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("photos"),
        F.min("date_uploaded").alias("first_upload"),
        F.min("date_taken").alias("first_taken"),
    )
    ids = users.select("user_id").distinct()
    return ids.join(per_owner, "user_id", "left").select(
        "user_id", F.coalesce("photos", F.lit(0)).cast("bigint").alias("photos"), "first_upload", "first_taken")


CLASS_WORDS = {"bird": ["bird", "birds"], "park": ["park", "parks", "nationalpark"]}
LIST_CATEGORY = {"birds": "bird", "parks": "park"}


def class_vocabulary(vocab_terms: DataFrame) -> DataFrame:
    """(term, category): trimmed lower-case terms of the bird and park lists plus the class words."""
    cat = F.coalesce(*[F.when(F.col("list_name") == k, F.lit(v)) for k, v in LIST_CATEGORY.items()])
    terms = vocab_terms.select(F.lower(F.trim("term")).alias("term"), cat.alias("category")) \
        .filter(F.col("category").isNotNull() & (F.col("term") != ""))
    spark = vocab_terms.sparkSession
    words = spark.createDataFrame([(w, c) for c, ws in CLASS_WORDS.items() for w in ws], "term string, category string")
    return terms.unionByName(words).distinct()


def categorize_photos(catalog: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """Classes named by each photo's normalised tags; ['other'] when none."""
    vocab = broadcast_if_small(class_vocabulary(vocab_terms))
    tags = catalog.select("photo_id", F.explode_outer(F.array_distinct(F.transform("tags", normalize_tag))).alias("term"))
    hits = tags.join(vocab, "term", "left")
    cats = hits.groupBy("photo_id").agg(F.array_sort(F.collect_set("category")).alias("c"))
    return cats.select(
        "photo_id",
        F.when(F.size("c") == 0, F.array(F.lit("other"))).otherwise(F.col("c")).alias("categories"),
        (F.size("c") > 1).alias("multi"),
    )


def match_vocabulary(catalog: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """Distinct catalogue tags ('+' as space) that equal a bird or park term, ignoring case and blanks."""
    terms = vocab_terms.select(F.lower(F.trim("term")).alias("key"),
                               F.coalesce(*[F.when(F.col("list_name") == k, F.lit(v)) for k, v in LIST_CATEGORY.items()]).alias("category")) \
        .filter(F.col("category").isNotNull() & (F.col("key") != "")).distinct()
    cands = catalog.select(F.explode(F.transform("tags", plus_to_space)).alias("candidate")).distinct()
    cands = cands.withColumn("key", F.lower(F.trim("candidate")))
    return cands.join(broadcast_if_small(terms), "key").select("candidate", "category").distinct()


def download_plan(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Photos with exactly one class (not 'other') and a download URL, with target file and shard."""
    one = categories.filter((F.size("categories") == 1) & (F.get("categories", 0) != "other")) \
        .select("photo_id", F.get("categories", 0).alias("category"))
    photos = catalog.filter((F.col("media_type") == "photo") & F.col("download_url").isNotNull()) \
        .select("photo_id", F.col("download_url").alias("url"))
    return photos.join(one, "photo_id").select(
        "photo_id", "category", "url",
        F.concat(F.col("photo_id").cast("string"), F.lit(".jpg")).alias("file_name"),
        F.pmod("photo_id", F.lit(10)).cast("int").alias("shard"))


DEEP_PAGE_ROWS = 100_000


def paginate_photos(catalog: DataFrame, per_page: int = 100, page: int = 3) -> DataFrame:
    """One page of photos sorted by upload time (newest first), ties by id, plus the page count.

    Early pages use a top-(page*per_page) selection per partition, so only the rows up
    to the requested page are merged. Beyond ``DEEP_PAGE_ROWS`` rows every photo is
    numbered through a range-partitioned sort, so no task holds more than its range.
    """
    photos = catalog.filter(F.col("media_type") == "photo").select("photo_id", "date_uploaded")
    offset = (page - 1) * per_page
    total = photos.select(F.count(F.lit(1))).scalar()
    pages = F.ceil(total / F.lit(per_page)).cast("bigint").alias("pages")
    if offset + per_page > DEEP_PAGE_ROWS:
        # A deep page: number every row through a range-partitioned sort instead.
        key = photos.select("photo_id", "date_uploaded",
                            F.coalesce(-F.unix_micros("date_uploaded"), F.lit(2 ** 62)).alias("_newest_first"))
        ranked = global_positions(key, ["_newest_first", "photo_id"])
        rows = ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + per_page))
        return rows.select("position", "photo_id", "date_uploaded", pages)
    rows = photos.orderBy(F.desc("date_uploaded"), F.asc("photo_id")).limit(offset + per_page).offset(offset)
    w = Window.orderBy(F.desc("date_uploaded"), F.asc("photo_id"))
    return rows.select(
        (F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("position"),
        "photo_id", "date_uploaded", pages,
    )


def top_photos(catalog: DataFrame, fans: DataFrame, k: int = 50) -> DataFrame:
    """The k most recent photos and the k with most fans, ties by id."""
    photos = catalog.filter(F.col("media_type") == "photo")
    recent = photos.select("photo_id", F.unix_seconds("date_uploaded").alias("score")) \
        .orderBy(F.desc_nulls_last("score"), F.asc("photo_id")).limit(k)
    favored = photos.select("photo_id").join(fans.select("photo_id", "fans"), "photo_id", "left") \
        .select("photo_id", F.coalesce("fans", F.lit(0)).cast("bigint").alias("score")) \
        .orderBy(F.desc("score"), F.asc("photo_id")).limit(k)
    wr = Window.orderBy(F.desc_nulls_last("score"), F.asc("photo_id"))
    return (recent.select(F.lit("recent").alias("ranking"), F.row_number().over(wr).alias("rank"), "photo_id", "score")
            .unionByName(favored.select(F.lit("favored").alias("ranking"), F.row_number().over(wr).alias("rank"),
                                        "photo_id", "score")))
