"""The photo catalogue: parsing the tab-separated metadata dump, first-writer-wins
de-duplication, quarantine of bad lines, and idempotent appends to a catalogue table.

A dump line has 23 positional fields (id, owner, nickname, taken, uploaded, device,
title, description, user tags, machine tags, longitude, latitude, accuracy, page URL,
download URL, licence, licence URL, server, farm, secret, original secret,
extension, photo/video marker). Lines are never quoted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aviary.functions.text import empty_to_null, percent_decode, plus_to_space
from aviary.sources.keyed_tables import append_new_keys

DUMP_FIELD_COUNT = 23
TAKEN_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d(?:\.\d{1,6})?)$"
LAST_SECOND = (2**63 - 1) // 1_000_000  # the farthest from 1970 that a timestamp reaches

CATALOG_COLUMNS = [
    "photo_id", "user_id", "user_nick", "date_taken", "date_uploaded", "capture_device",
    "title", "description", "user_tags", "tags", "longitude", "latitude", "accuracy",
    "page_url", "download_url", "license", "media_type", "source_file",
]


def taken_timestamp(text: Column) -> Column:
    """A wall-clock 'yyyy-MM-dd HH:mm:ss[.f]' as timestamp_ntz, null when it does not parse
    or is not a real date (all zeros). Built from its parts, so the session time zone
    plays no part."""
    part = [F.regexp_extract(text, TAKEN_PATTERN, i) for i in range(1, 7)]
    ok = F.regexp_like(text, F.lit(TAKEN_PATTERN))
    return F.when(ok, F.try_make_timestamp_ntz(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                                               part[3].cast("int"), part[4].cast("int"),
                                               part[5].cast("decimal(16,6)")))


def uploaded_timestamp(text: Column) -> Column:
    """Epoch seconds as a timestamp, null when they are not a number or beyond what a timestamp holds."""
    seconds = text.try_cast("bigint")
    return F.timestamp_seconds(F.when(seconds.between(-LAST_SECOND, LAST_SECOND), seconds))


def _field(i: int) -> Column:
    return empty_to_null(F.get(F.col("f"), i))


def split_dump(dump: DataFrame) -> DataFrame:
    """Split each dump line on tabs (no quoting) and decide whether it is accepted.

    Adds ``f`` (the fields), ``photo_id`` and ``reason`` (null when accepted).
    """
    f = F.split(F.col("line"), "\t", -1)
    out = dump.select("file_name", "line_no", "line", f.alias("f"))
    pid = F.get(F.col("f"), 0).try_cast("bigint")
    reason = (
        F.when(F.size("f") < DUMP_FIELD_COUNT, F.lit("short_line"))
        .when(pid.isNull(), F.lit("bad_id"))
    )
    return out.withColumn("photo_id", pid).withColumn("reason", reason)


def dump_rejects(split: DataFrame) -> DataFrame:
    """Lines that cannot enter the catalogue, with their reason."""
    return split.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def first_line_keys(split: DataFrame) -> DataFrame:
    """(photo_id, file_name, line_no) of the first accepted line of each photo id.

    A min over (file_name, line_no) is a partial aggregate: a photo id repeated on
    many lines is pre-combined on the map side, and only three narrow columns are
    shuffled.
    """
    acc = split.filter(F.col("reason").isNull())
    m = acc.groupBy("photo_id").agg(F.min(F.struct("file_name", "line_no")).alias("m"))
    return m.select("photo_id", F.col("m.file_name").alias("file_name"), F.col("m.line_no").alias("line_no"))


def keep_first(split: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep, of per-line ``rows`` (keyed by photo_id, file_name, line_no), the first line per id.

    ``rows`` are projected per line before this join, so column pruning leaves only
    the columns a job uses in the shuffle; joining on all three keys spreads a hot
    photo id over many partitions; copies of a line are then dropped on the same
    keys, which reuses the join's partitioning.
    """
    keys = ["photo_id", "file_name", "line_no"]
    return rows.join(first_line_keys(split), keys).dropDuplicates(keys)


def first_lines(split: DataFrame) -> DataFrame:
    """The split fields of the first accepted line of each photo id."""
    acc = split.filter(F.col("reason").isNull()).select("photo_id", "file_name", "line_no", "f")
    return keep_first(split, acc)


def project_catalog(first: DataFrame, **more: Column) -> DataFrame:
    """Typed catalogue columns from the split fields of each line, keys kept, and ``more`` columns."""
    raw_tags = F.get(F.col("f"), 8)
    tags = F.filter(F.transform(F.split(F.coalesce(raw_tags, F.lit("")), ",", -1), percent_decode),
                    lambda t: t != "")
    return first.select(
        "photo_id", "file_name", "line_no",
        _field(1).alias("user_id"),
        percent_decode(_field(2)).alias("user_nick"),
        taken_timestamp(_field(3)).alias("date_taken"),
        uploaded_timestamp(_field(4)).alias("date_uploaded"),
        percent_decode(_field(5)).alias("capture_device"),
        plus_to_space(_field(6)).alias("title"),
        _field(7).alias("description"),
        percent_decode(_field(8)).alias("user_tags"),
        tags.alias("tags"),
        _field(10).try_cast("double").alias("longitude"),
        _field(11).try_cast("double").alias("latitude"),
        _field(12).try_cast("int").alias("accuracy"),
        _field(13).alias("page_url"),
        _field(14).alias("download_url"),
        _field(15).alias("license"),
        F.when(F.trim(F.get(F.col("f"), 22)) == "0", F.lit("photo")).otherwise(F.lit("video")).alias("media_type"),
        F.col("file_name").alias("source_file"),
        *(column.alias(name) for name, column in more.items()),
    )


def catalog_rows(split: DataFrame, where: Column | None = None) -> DataFrame:
    """The de-duplicated catalogue from split dump lines: typed per line, then the first
    line of each id kept.

    Only photos for which ``where`` holds are returned. First lines are chosen among all
    accepted lines, so the others can go before the shuffle.
    """
    typed = project_catalog(split.filter(F.col("reason").isNull()))
    typed = typed if where is None else typed.filter(where)
    return keep_first(split, typed).select(*CATALOG_COLUMNS)


def catalog_from_dump(dump: DataFrame, where: Column | None = None) -> DataFrame:
    """The de-duplicated photo catalogue of a dump (first writer wins per id), or the part for which ``where`` holds."""
    return catalog_rows(split_dump(dump), where)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> int:
    """Append to the Parquet table at ``path`` the rows whose keys it does not hold; returns how many.

    Re-running with the same input adds nothing. Plain Parquet has no transactions, so one writer at
    a time. The rows are counted while they are written.
    """
    try:
        rows = rows.join(rows.sparkSession.read.parquet(path).select(*keys), keys, "left_anti")
    except AnalysisException as exc:  # the table does not exist yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    added = Observation()
    rows.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return added.get["rows"]


def append_new_photos(catalog_rows: DataFrame, catalog_path: str) -> int:
    """Append to the catalogue only photo ids that it does not hold; returns how many.

    The catalogue is laid out by photo id, so only the new rows are shuffled.
    """
    return append_new_keys(catalog_rows, catalog_path, "photo_id")


def append_rejects(rejects: DataFrame, quarantine_path: str) -> int:
    """Append rejected lines to the quarantine, keyed by (file_name, line_no); returns how many."""
    keys = ["file_name", "line_no"]
    return append_new(rejects.dropDuplicates(keys), quarantine_path, keys)


def ingest_dump(dump: DataFrame, catalog_path: str, quarantine_path: str) -> dict:
    """Load a dump into the catalogue table and its rejects into the quarantine."""
    split = split_dump(dump)
    return {"added": append_new_photos(catalog_rows(split), catalog_path),
            "rejected": append_rejects(dump_rejects(split), quarantine_path)}


PHOTO_SIZE_CODES = ["s", "t", "m", "z", "b"]
STATIC_HOST = ".static.photoshare.test/"


def photo_urls(split: DataFrame) -> DataFrame:
    """Image URLs for the standard size codes, from farm (field 18), server (17) and secret (19)
    of each photo's first accepted line."""
    farm = _field(18).try_cast("int")
    server = _field(17).try_cast("int")
    secret = _field(19)
    per_line = split.filter(F.col("reason").isNull()).select(
        "photo_id", "file_name", "line_no", farm.alias("farm"), server.alias("server"), secret.alias("secret"))
    base = keep_first(split, per_line)
    base = base.filter(F.col("farm").isNotNull() & F.col("server").isNotNull() & F.col("secret").isNotNull())
    sizes = F.array(*[F.lit(s) for s in PHOTO_SIZE_CODES])
    return base.select("photo_id", "farm", "server", "secret", F.explode(sizes).alias("size")).select(
        "photo_id", "size",
        F.concat(F.lit("http://farm"), F.col("farm").cast("string"), F.lit(STATIC_HOST),
                 F.col("server").cast("string"), F.lit("/"), F.col("photo_id").cast("string"), F.lit("_"),
                 F.col("secret"), F.lit("_"), F.col("size"), F.lit(".jpg")).alias("url"),
    )


def dump_revisions(split: DataFrame) -> DataFrame:
    """Photo ids that appear on more than one accepted line: how many lines, how many
    distinct versions of the record (exact copies count once), the files holding them,
    and whether any field changed. Lines are reduced to digests before the shuffle."""
    acc = split.filter(F.col("reason").isNull()).select("photo_id", "file_name", F.sha2(F.col("line"), 256).alias("h"))
    g = acc.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("h").alias("versions"),
        F.array_sort(F.collect_set("file_name")).alias("files"))
    return g.filter(F.col("lines") > 1).withColumn("changed", F.col("versions") > 1)
