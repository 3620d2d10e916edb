"""Sets, pools, galleries, favourites, comments, contacts and requested edits,
joined to the photo catalogue. Every side is aggregated to one row per join key
before it meets the catalogue, so hot photos and prolific users are pre-combined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.functions.joins import broadcast_if_small


def collection_photos(memberships: DataFrame, catalog: DataFrame) -> DataFrame:
    """Photos per collection; a repeated membership keeps its earliest addition
    (among copies added at the same time, one with a comment)."""
    first = memberships.groupBy("collection_id", "photo_id").agg(
        F.min(F.struct("added", F.col("comment").isNull().alias("no_comment"), "kind", "comment")).alias("m"))
    photos = catalog.select("photo_id", "title")
    return first.join(photos, "photo_id").select(
        "collection_id", "photo_id", F.col("m.kind").alias("kind"), "title", F.col("m.added").alias("added"),
        F.when(F.col("m.kind") == "gallery", F.coalesce(F.col("m.comment"), F.lit(""))).alias("comment"))


def list_collections(memberships: DataFrame) -> DataFrame:
    """Each collection with its owner, kind, title, distinct photos and first/last addition."""
    return memberships.groupBy("collection_id").agg(
        F.first("owner_id", ignorenulls=True).alias("owner_id"),
        F.first("kind", ignorenulls=True).alias("kind"),
        F.first("collection_title", ignorenulls=True).alias("title"),
        F.count_distinct("photo_id").alias("photos"),
        F.min("added").alias("first_added"),
        F.max("added").alias("last_added"),
    )


def user_favorites(favorites: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue photos marked by each user, earliest mark per (user, photo)."""
    marks = favorites.groupBy("user_id", "photo_id").agg(F.min("favedate").alias("favedate"))
    photos = catalog.select("photo_id", F.col("user_id").alias("owner_id"), "media_type")
    return marks.join(photos, "photo_id").select("user_id", "photo_id", "favedate", "owner_id", "media_type")


def distinct_users(users: DataFrame) -> DataFrame:
    """One profile per user_id (repeated fetches are identical copies)."""
    return users.dropDuplicates(["user_id"])


def user_contacts(users: DataFrame) -> DataFrame:
    """Each user's distinct contacts with the contact's trimmed username, null when unknown.

    A popular contact is a hot join key, so the profile names are broadcast when the
    row-count check allows it."""
    profiles = distinct_users(users)
    pairs = profiles.select("user_id", F.explode("contacts").alias("contact_id")).distinct()
    names = profiles.select(F.col("user_id").alias("contact_id"), F.trim("username").alias("contact_name"))
    return pairs.join(broadcast_if_small(names), "contact_id", "left").select("user_id", "contact_id", "contact_name")


def find_users(users: DataFrame, probes: DataFrame) -> DataFrame:
    """Users whose username or e-mail equals a probe after trimming and lower-casing.

    Two equi-joins (one per field) replace an OR condition, which Spark could only
    run as a nested loop.
    """
    profiles = distinct_users(users)
    keys = (profiles.select(F.lower(F.trim("username")).alias("k"), "user_id", "username")
            .unionByName(profiles.filter(F.col("email").isNotNull())
                         .select(F.lower(F.trim("email")).alias("k"), "user_id", "username"))
            .distinct())
    p = probes.select("probe").distinct().withColumn("k", F.lower(F.trim("probe")))
    return p.join(keys, "k").select("probe", "user_id", "username").distinct()


def username_email_probes(users: DataFrame) -> DataFrame:
    """Probe list of every distinct trimmed username upper-cased plus every distinct e-mail."""
    names = users.select(F.upper(F.trim("username")).alias("probe"))
    mails = users.filter(F.col("email").isNotNull()).select(F.col("email").alias("probe"))
    return names.unionByName(mails).distinct()


COMMENT_FIELDS = ["comment_id", "author_id", "created", "text"]


def photo_comments(catalog: DataFrame, comments: DataFrame) -> DataFrame:
    """Every catalogue photo with its comments ordered by (created, comment_id), or null."""
    per_photo = comments.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.array_sort(F.collect_list(F.struct("created", "comment_id", "author_id", "text"))).alias("c"))
    out = catalog.select("photo_id").join(per_photo, "photo_id", "left")
    return out.select(
        "photo_id", F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.transform("c", lambda s: F.struct(*[s[f].alias(f) for f in COMMENT_FIELDS])).alias("comments"))


def photo_contexts(catalog: DataFrame, memberships: DataFrame) -> DataFrame:
    """Sets and pools (not galleries) holding each catalogue photo, with counts."""
    ctx = memberships.filter(F.col("kind").isin("set", "pool")).groupBy("photo_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "set", F.col("collection_id")))).alias("sets"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "pool", F.col("collection_id")))).alias("pools"))
    empty = F.array().cast("array<bigint>")
    out = catalog.select("photo_id").join(ctx, "photo_id", "left") \
        .select("photo_id", F.coalesce("sets", empty).alias("sets"), F.coalesce("pools", empty).alias("pools"))
    return out.select("photo_id", "sets", "pools", F.size("sets").alias("set_count"), F.size("pools").alias("pool_count"))


def favorite_stats(favorites: DataFrame) -> DataFrame:
    """Per photo: distinct fans, their sorted ids, first and last mark."""
    return favorites.groupBy("photo_id").agg(
        F.count_distinct("user_id").alias("fans"),
        F.array_sort(F.collect_set("user_id")).alias("users"),
        F.min("favedate").alias("first_fave"),
        F.max("favedate").alias("last_fave"))


def photo_favorite_stats(catalog: DataFrame, favorites: DataFrame) -> DataFrame:
    out = catalog.select("photo_id").join(favorite_stats(favorites), "photo_id", "left")
    return out.select(
        "photo_id", F.coalesce("fans", F.lit(0)).cast("bigint").alias("fans"),
        F.coalesce("users", F.array().cast("array<string>")).alias("users"), "first_fave", "last_fave")


EDIT_OPS = ["set_tags", "add_tags", "remove_tag", "set_meta"]


def apply_tag_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Final tags, title and description of each catalogue photo after its edits,
    applied in (requested_at, edit_id) order.

    set_tags replaces the (de-duplicated) tags, add_tags appends absent tags,
    remove_tag drops equal tags, set_meta replaces non-null title/description.
    Instead of folding each photo's edit history in one task, the result is derived
    with aggregates over (photo, tag) keys, all partially combined before shuffles:

    * only tag edits after the photo's last set_tags matter, and its tags (or the
      catalogue's) are the starting list;
    * a tag ends present if it started present and was never removed afterwards, or
      if an add follows its last removal;
    * a present tag keeps its starting position unless it was removed, in which case
      it sits where its first add after the last removal appended it.
    """
    seq = F.struct("requested_at", "edit_id")
    known = edits.filter(F.col("op").isin(*EDIT_OPS)).join(catalog.select("photo_id"), "photo_id", "left_semi") \
        .withColumn("seq", seq)
    empty = F.array().cast("array<string>")

    per_photo = known.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.max(F.when(F.col("op") == "set_tags", F.struct("seq", F.coalesce("tags", empty).alias("tags")))).alias("last_set"),
        F.max(F.when((F.col("op") == "set_meta") & F.col("title").isNotNull(), F.struct("seq", "title"))).alias("t"),
        F.max(F.when((F.col("op") == "set_meta") & F.col("description").isNotNull(),
                     F.struct("seq", "description"))).alias("d"))
    base = per_photo.join(catalog.select("photo_id", F.col("tags").alias("cat_tags"), F.col("title").alias("cat_title"),
                                         F.col("description").alias("cat_desc")), "photo_id")

    start = base.select("photo_id", F.posexplode(F.array_distinct(F.coalesce(
        F.col("last_set.tags"), F.col("cat_tags"), empty))).alias("start_pos", "tag"))
    later = known.filter(F.col("op").isin("add_tags", "remove_tag")) \
        .join(base.select("photo_id", F.col("last_set.seq").alias("set_seq")), "photo_id") \
        .filter(F.col("set_seq").isNull() | (F.col("seq") > F.col("set_seq")))
    touches = later.select("photo_id", "op", "seq", F.posexplode(F.coalesce("tags", empty)).alias("pos", "tag"))
    removed = touches.filter(F.col("op") == "remove_tag").groupBy("photo_id", "tag").agg(F.max("seq").alias("last_remove"))
    readded = touches.filter(F.col("op") == "add_tags").join(removed, ["photo_id", "tag"], "left") \
        .filter(F.col("last_remove").isNull() | (F.col("seq") > F.col("last_remove"))) \
        .groupBy("photo_id", "tag").agg(F.min(F.struct("seq", "pos")).alias("first_add"))

    state = start.join(removed, ["photo_id", "tag"], "full").join(readded, ["photo_id", "tag"], "full")
    kept_start = F.col("start_pos").isNotNull() & F.col("last_remove").isNull()
    present = state.filter(kept_start | F.col("first_add").isNotNull()).select(
        "photo_id", "tag",
        F.when(kept_start, F.struct(F.lit(0).alias("g"), F.col("start_pos").cast("long").alias("i"),
                                    F.lit(None).cast("struct<requested_at:timestamp,edit_id:bigint>").alias("s"),
                                    F.lit(0).alias("p")))
        .otherwise(F.struct(F.lit(1).alias("g"), F.lit(0).cast("long").alias("i"), F.col("first_add.seq").alias("s"),
                            F.col("first_add.pos").alias("p"))).alias("order"))
    tags = present.groupBy("photo_id").agg(F.array_sort(F.collect_list(F.struct("order", "tag"))).alias("o"))

    out = base.join(tags, "photo_id", "left")
    return out.select(
        "photo_id",
        F.coalesce(F.transform("o", lambda x: x["tag"]), empty).alias("tags"),
        F.coalesce(F.col("t.title"), F.col("cat_title")).alias("title"),
        F.coalesce(F.col("d.description"), F.col("cat_desc")).alias("description"),
        F.col("edits").cast("bigint").alias("edits"))


def upsert_catalog(changed: DataFrame, catalog_path: str, out_path: str) -> None:
    """Write a new catalogue version at ``out_path``: changed rows replace their ids,
    untouched rows are copied as they are."""
    spark = changed.sparkSession
    current = spark.read.parquet(catalog_path)
    keep = current.join(changed.select("photo_id"), "photo_id", "left_anti")
    updated = current.join(changed.select("photo_id", F.col("tags").alias("t2"), F.col("title").alias("ti2"),
                                          F.col("description").alias("d2")), "photo_id") \
        .withColumn("tags", F.col("t2")).withColumn("title", F.col("ti2")).withColumn("description", F.col("d2")) \
        .drop("t2", "ti2", "d2").select(*current.columns)
    keep.unionByName(updated).write.mode("errorifexists").parquet(out_path)


ICON_HOST = ".photoshare.test/"


def owner_icon_urls(users: DataFrame) -> DataFrame:
    """Each user's icon URL; the default icon where the profile names no icon server."""
    server = F.max("icon_server").alias("server")
    own = F.concat(F.lit("http://photos"), F.col("server").cast("string"), F.lit(f"{ICON_HOST}buddyicons/"), "user_id", F.lit(".jpg"))
    return users.groupBy("user_id").agg(server).select(
        "user_id", F.when(F.col("server") > 0, own).otherwise(F.lit(f"http://www{ICON_HOST}images/buddyicon.jpg")).alias("icon_url"))
