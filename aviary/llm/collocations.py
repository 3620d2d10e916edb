"""Word sequences that occur together more often than their parts suggest.

Every word starts one window: the longest phrase from there that can be part of a result. Spark
counts the windows, so there is one row for each word of the text, however many phrases are
frequent; its rollup over the words of a window adds up the counts of all shorter phrases. A window
ends at a sign, or where its last two or three words are too rare together in the language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aviary.functions.joins import broadcast_if_small
from aviary.llm.storage import stored
from aviary.session import ship_package

PAD = "."  # parts pieces, and fills windows; no word has one
SIGNS = bytes(46 if b in b".,;:!?" or 10 <= b <= 13 else b for b in range(256)).translate(bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))
FILTER_BITS = 1 << 26  # size of the table of frequent words and pairs, whatever the input: 8 MB
CHUNK = 500_000  # words that a task looks at together
KNOWN_WORDS = 300_000  # different words that a task keeps numbers for


class Run(NamedTuple):
    """A long run of words: numbers, 0 between pieces and documents, and each place's language."""

    number: np.ndarray
    language: np.ndarray
    words: list[bytes]  # by number
    hashes: np.ndarray  # of the words
    names: list[str]  # of the languages


def word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    """Read (language, text) batches as runs of about ``CHUNK`` words."""
    numbers, names, hashes, parts, languages, size = {}, {}, np.zeros(0, np.uint64), [], [], 0

    def run() -> Run:
        nonlocal hashes
        words = list(numbers)
        hashes = np.append(hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, words[len(hashes):]), np.uint64))
        return Run(np.concatenate(parts), np.repeat(np.array(languages, np.int32), [len(p) for p in parts]), words, hashes, list(names))

    for b in batches:
        for language, text in zip(b.column(0).to_pylist(), b.column(1)):
            if not numbers:
                numbers = defaultdict(None, {PAD.encode(): 0})
                numbers.default_factory = numbers.__len__
            found = (text.as_py() or "").encode("utf-8", "replace").translate(SIGNS).replace(b".", b" . ").split()
            found.append(b".")
            parts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
            languages.append(names.setdefault(language, len(names)))
            size += len(found)
            if size >= CHUNK:
                yield run()
                parts, languages, size = [], [], 0
                if len(numbers) > KNOWN_WORDS:
                    numbers, names, hashes = {}, {}, np.zeros(0, np.uint64)
    if parts:
        yield run()


def phrase_hashes(run: Run) -> list[np.ndarray]:
    """A hash for the phrases of one, two and three words that start at each place, within the language."""
    word = run.hashes[run.number]
    found = [np.array([xxhash.xxh3_64_intdigest(n.encode()) for n in run.names], np.uint64)[run.language]]
    for ahead in range(3):
        mixed = (found[-1] ^ (found[-1] >> np.uint64(29)) ^ np.append(word[ahead:], np.zeros(ahead, np.uint64))[: len(word)]) * np.uint64(0x9E3779B97F4A7C15)
        found.append(mixed ^ (mixed >> np.uint64(32)))
    return found[1:]


def ahead(flags: np.ndarray, places: int) -> np.ndarray:
    """``flags`` as seen from ``places`` before; false beyond the end."""
    return np.append(flags[places:], np.zeros(places, bool))[: len(flags)]


def frequent_bits(texts: DataFrame, least: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """Bit table with the hash of every word and pair that occurs ``least`` times in its language.

    With the table of ``pairs``, the same for phrases of three words that are made of frequent pairs.
    Other phrases may share a bit. That costs some rows, never a result.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for run in word_runs(batches):
            number = run.number
            one, two, three = phrase_hashes(run)
            pair = (number > 0) & ahead(number > 0, 1)
            if table is None:
                keys = np.concatenate([one[number > 0], two[pair]])
            else:
                pair = pair & has_bit(table, two)
                keys = three[pair & ahead(pair, 1)]
            key, count = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], names=["key", "n"])

    often = texts.mapInArrow(rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("key", F.lit(FILTER_BITS)) + 1  # Spark's pages start after a multiple of 32,768
    pages = often.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for r in pages.toLocalIterator():  # 2,048 pages of 4 KB at most
        table[r.page - 1] = np.frombuffer(r.bits, np.uint8)
    return table.ravel()


def has_bit(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key.view(np.int64) % FILTER_BITS
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def word_windows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """The window of every word of ``texts``: (lang, phrase), where ``PAD`` stands for a word that is itself too rare."""
    pairs = frequent_bits(texts, least)
    shared = texts.sparkSession.sparkContext.broadcast((pairs, frequent_bits(texts, least, pairs) if longest > 2 else pairs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, triples = shared.value
        for run in word_runs(batches):
            number = run.number
            one, two, three = phrase_hashes(run)
            start = np.flatnonzero(number > 0)
            pair = (number > 0) & ahead(number > 0, 1) & has_bit(pairs, two)
            triple = pair & ahead(pair, 1) & has_bit(triples, three)
            alive = has_bit(pairs, one)
            words = pa.array(run.words, pa.string())
            phrase = [words.take(pa.array(np.where(alive, number, 0)[start]))]
            for i in range(1, longest):
                alive = alive & (pair if i == 1 else ahead(triple, i - 2))
                there = alive[start]
                phrase.append(words.take(pa.array(number[np.where(there, start + i, 0)], mask=~there)))
            phrases = pc.binary_join_element_wise(*phrase, " ", null_handling="skip")
            languages = pa.array(run.names, pa.string()).take(pa.array(run.language[start]))
            yield from pa.table([languages, phrases], names=["lang", "phrase"]).to_batches(max_chunksize=50_000)

    return texts.mapInArrow(rows, "lang string, phrase string")


def count_windows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """Counts of windows, padded to the longest length: (lang, w1, w2, ..., n)."""
    counted = word_windows(texts, longest, least).groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n"))
    words = F.split("phrase", " ")
    return counted.select("lang", *(F.coalesce(F.get(words, F.lit(i)), F.lit(PAD)).alias(f"w{i + 1}") for i in range(longest)), "n")


def phrase_counts(windows: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, words, n) for all phrases that occur ``least`` times, and for each language (no words) all of its words."""
    columns = [f"w{i + 1}" for i in range(longest)]
    length = sum((1 - F.grouping(c) for c in columns), F.lit(0)).cast("int").alias("length")
    summed = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), length, F.grouping("lang").alias("all"))
    last = F.coalesce(*(F.col(c) for c in reversed(columns)), F.lit(""))  # columns beyond a phrase's length are null
    whole = summed.where((F.col("all") == 0) & (last != PAD) & ((F.col("length") == 0) | (F.col("n") >= least)))
    return whole.select("lang", F.array_compact(F.array(*columns)).alias("words"), "n")


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, covered_percent: int = 100, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language that most exceed what their parts suggest.

    Candidates are phrases of 2 to ``longest`` words that occur at least ``least`` times. Cut in two, a
    phrase with count a and parts with counts l and r, among n words, scores floor(1000 a n / (l r)); its
    lowest cut counts, the shorter first part if equal. A candidate goes if a longer one that holds it
    occurs ``covered_percent`` % as often. Returns (lang, rank, phrase, a, l, r, n, score), equal scores by
    descending a and then phrase. Null languages are ``und``; null and empty texts have no words. Repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    windows = stored(count_windows(texts, longest, least), "word-windows")
    counts = stored(phrase_counts(windows, longest, least), "phrase-counts")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    phrases = counts.where(F.size("words") > 0)
    found = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(k.alias("k"), F.slice("words", F.lit(1), k).alias("first"), F.slice("words", k + 1, F.size("words")).alias("rest"))
    )
    part = lambda name, count: phrases.select("lang", F.col("words").alias(name), F.col("n").alias(count))
    cut = found.select("lang", "words", "a", F.inline(cuts)).join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cut = cut.join(broadcast_if_small(totals, 100_000), "lang").withColumn("up", wide("a") * wide("total") * F.lit(1000).cast("decimal(4,0)"))
    cut = cut.withColumn("down", wide("l") * wide("r")).withColumn("score", F.expr("up div down"))
    scored = cut.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("best"))

    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda s: F.transform(F.sequence(F.lit(1), F.size("words") - s + 1), lambda i: F.slice("words", i, s))))
    covers = found.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    left = scored.join(covers, ["lang", "words"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("best.a"), F.lit(True)))
    named = left.select("lang", F.array_join("words", " ").alias("phrase"), "best.a", "best.l", "best.r", "best.n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
