"""Benchmark items whose wording occurs in documents.

An item is looked for by windows of a few consecutive words. A document that holds a window
holds all of its shingles, so it is enough to join the window's rarest one. Bounds on length and
position drop what can't be a whole window, and the words themselves decide the rest.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviary.functions.joins import broadcast_if_small
from aviary.llm.storage import stored, unused_name

#: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 1_000_000  # shingles of the items that are looked for at once


def word_list(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case; none for null."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows (``words``) with the sorted ids of the items that hold them.

    An item of fewer words than ``window`` is one window; one without words has none.
    """
    words = items.select(F.col(item_id).cast("string").alias("item"), word_list(F.col(text)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    cut = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    return cut.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))


def window_shingles(windows: DataFrame, width: int) -> DataFrame:
    """Every shingle of every window: its hash, width and place. A short window is one shingle."""
    wide = F.least(F.size("words"), F.lit(width))
    place = F.sequence(F.lit(0), F.size("words") - wide)
    shingle = F.transform(place, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice("words", i + 1, wide)).alias("shingle")))
    return windows.select("words", wide.alias("width"), F.inline(shingle))


def shingle_places(docs: DataFrame, shingles: DataFrame, widths: list[int], window: int) -> DataFrame:
    """Places of documents (``id``, ``version``, ``text``) that hold one of ``shingles``, with the words around."""
    wide = max(widths)
    words = docs.select("id", "version", word_list(F.col("text")).alias("all"))
    shifted = F.arrays_zip(*(F.slice("all", i + 1, F.greatest(F.size("all"), F.lit(1))) for i in range(wide)))
    each = words.select("id", "version", "all", F.posexplode(shifted).alias("at", "next"))
    hashes = [F.when(F.col("next")[str(w - 1)].isNotNull(), F.xxhash64(*(F.col("next")[str(i)] for i in range(w)))) for w in widths]
    each = each.withColumn("shingle", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))
    first = F.greatest(F.col("at") - window + 1, F.lit(0))
    return each.join(F.broadcast(shingles), "shingle").select(
        "id", "version", "shingle", "at", F.size("all").alias("n_words"), first.alias("first"), F.slice("all", first + 1, 2 * window - 1).alias("around")
    )


def find_items(
    docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Where the wording of ``items`` occurs in ``docs``: (id, n_words, spans, items) for every row of ``docs``.

    ``spans`` are the runs of words inside any occurrence of a window (``start`` and ``end`` count words
    from 0, end exclusive); ``items`` are the ids of the items found, as text in byte order. Both are
    empty for clean documents and for null or empty texts. Rows that repeat an id are each judged by
    their own text. Items without an id mark words, but aren't listed. Other columns are left out.
    """
    keyed = docs.select(F.col(id).alias("id"), F.xxhash64(F.col(text)).alias("version"), F.col(text).cast("string").alias("text"))
    windows = stored(item_windows(items, item_id, item_text, window), "item-windows")
    shingles = stored(window_shingles(windows, min(shingle, window)), "item-shingles")
    widths = sorted(r.width for r in shingles.select("width").distinct().collect()) or [1]
    wanted = shingles.select("shingle").distinct()
    blocks = -(-wanted.count() // BLOCK) or 1
    parts = [wanted.where(F.pmod("shingle", F.lit(blocks)) == b) for b in range(blocks)]
    places = stored(reduce(DataFrame.unionAll, (shingle_places(keyed, p, widths, window) for p in parts)), "shingle-places")

    known = shingles.join(places.groupBy("shingle").count(), "shingle", "left")
    rarest = known.groupBy("words").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "shingle")).alias("rare"))
    rarest = rarest.where("rare.count > 0").join(windows, "words").select("rare.shingle", "rare.place", "words", "items")
    start, length = F.col("at") - F.col("place"), F.size("words")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    same = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("words")
    found = places.join(broadcast_if_small(rarest, BLOCK), "shingle").where(fits & same)
    found = found.select("id", "version", start.alias("start"), (start + length).alias("end"), "items")

    by_start = Window.partitionBy("id", "version").orderBy("start")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = found.withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
    runs = opens.withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("id", "version", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("items").alias("items"))
    hit = runs.groupBy("id", "version").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items")
    )
    all = keyed.select("id", "version", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    joined = all.alias("d").join(hit.alias("h"), F.col("d.id").eqNullSafe(F.col("h.id")) & (F.col("d.version") == F.col("h.version")), "left")
    empty = lambda column: F.coalesce(f"h.{column}", F.array().cast(hit.schema[column].dataType)).alias(column)
    return joined.select(F.col("d.id").alias(id), "n_words", empty("spans"), empty("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows whose id has a text with the wording of an item; all columns stay."""
    hit = unused_name(docs, "hit")
    found = find_items(docs, items, id=id, **options).where(F.size("spans") > 0).select(F.col(id).alias(hit)).distinct()
    return docs.join(found, docs[id].eqNullSafe(found[hit]), "left_anti")
