"""Ranked word search of many questions over all documents.

Scores are matrix products: the weights of a tile of questions times the impacts of a tile of
documents, over the few words that these questions use. All entries are whole numbers, and
no partial sum reaches 2^53, so doubles give exact scores. The best of every tile meet in one ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aviary.llm.storage import stored
from aviary.session import ship_package

BLOCK_CHARS = 1_000_000  # characters of questions that are answered in one pass over the documents
TILE_WORDS = 2048  # different words of the questions that are scored in one product
TILE_DOCS = 512
IMPACT = 1_000_000  # no word of a document counts more than this
EXACT = 2**53  # whole numbers below this are exact as doubles

#: Bytes of a text: ASCII letters in lower case, digits and all beyond ASCII stay, the rest parts words.
_KEPT = ascii_lowercase + "0123456789"
TERMS = bytes(b if b > 127 or chr(b) in _KEPT else b + 32 if chr(b) in ascii_uppercase else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The words of a whole text as UTF-8; none for null."""
    return (text or "").encode("utf-8", "replace").translate(TERMS).split()


class Tile(NamedTuple):
    """Some questions, the words they use in ascending order, and the weight of each word for each question."""

    questions: np.ndarray
    words: np.ndarray
    weights: np.ndarray


def question_tiles(questions: list[Counter], weight: np.ndarray) -> list[Tile]:
    """Deal questions (word number: count) into tiles of about ``TILE_WORDS`` words and exact partial sums.

    A question of more words, or with a sum that could reach 2^53, spreads over several tiles.
    """
    tiles, part, used, budget = [], {}, set(), (EXACT - 1) // IMPACT

    def close() -> None:
        if part:
            words = np.array(sorted(used), np.int64)
            table = np.zeros((len(words), len(part)), np.float64)
            for column, counts in enumerate(part.values()):
                at = np.searchsorted(words, list(counts))
                table[at, column] = list(counts.values())
            tiles.append(Tile(np.array(list(part)), words, table))
            part.clear()
            used.clear()

    for number, counts in enumerate(questions):
        held, total = {}, 0
        for word in sorted(counts):
            left = counts[word] * int(weight[word])
            while left:
                if total == budget or len(held) == TILE_WORDS:  # the rest of this question goes on in a tile of its own
                    close()
                    part[number] = held
                    used.update(held)
                    close()
                    held, total = {}, 0
                taken = min(left, budget - total)
                held[word] = held.get(word, 0) + taken
                total += taken
                left -= taken
        if len(used | held.keys()) > TILE_WORDS:
            close()
        if held:
            part[number] = held
            used.update(held)
    close()
    return tiles


class Best:
    """The ``k`` highest scores of each question so far, equal scores by ascending id."""

    def __init__(self, questions: int, k: int):
        self.k = k
        self.question, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.zeros(questions, np.int64)  # what a document has to beat
        self.last = np.full(questions, np.iinfo(np.int64).min)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per question."""
        better = (scores > self.least) | ((scores == self.least) & (ids[:, None] < self.last))
        doc, question = np.nonzero(better)
        if not len(doc):
            return
        found = [np.concatenate(p) for p in ((self.question, question), (self.score, scores[doc, question]), (self.id, ids[doc]))]
        order = np.lexsort((found[2], -found[1], found[0]))
        question, score, id = (f[order] for f in found)
        first = np.searchsorted(question, question)
        rank = np.arange(len(question)) - first
        self.question, self.score, self.id = (f[rank < self.k] for f in (question, score, id))
        full = rank == self.k - 1
        self.least[question[full]], self.last[question[full]] = score[full], id[full]


def tile_scores(tiles: list[Tile], questions: int, doc: np.ndarray, word: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
    """Scores of a tile of documents (entries ``doc``, ``word``, ``impact``) for all questions."""
    scores = np.zeros((docs, questions), np.int64)
    for tile in tiles:
        at = np.minimum(np.searchsorted(tile.words, word), len(tile.words) - 1)
        used = tile.words[at] == word
        impacts = np.zeros((docs, len(tile.words)), np.float64)
        impacts[doc[used], at[used]] = impact[used]
        scores[:, tile.questions] += (impacts @ tile.weights).astype(np.int64)
    return scores


def count_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document (``id``, ``text``) its number of words, and which of ``numbers`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for b in batches:
            sizes, words, counts = [], [], []
            for text in b.column(1):
                found = terms(text.as_py())
                sizes.append(len(found))
                word = np.fromiter(map(get, found, repeat(-1)), np.int32, len(found))
                word, count = np.unique(word[word >= 0], return_counts=True)
                words.append(word)
                counts.append(count.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, words)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int32())) for x in (words, counts)] if words else [pa.array([], pa.list_(pa.int32()))] * 2
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "words", "counts"])

    return docs.mapInArrow(rows, "id long, n long, words array<int>, counts array<int>")


def search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents for each of ``items``, which are (number, id, text)."""
    questions = [Counter(terms(text)) for _, _, text in items]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*questions)))}
    counted = stored(count_words(docs, numbers), "item-words")
    size = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for r in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # as many as the block has words
        holding[r.word] = r["count"]
    total, length = map(int, size)
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    tiles = question_tiles([Counter({numbers[w]: c for w, c in q.items()}) for q in questions], weight)
    shared = docs.sparkSession.sparkContext.broadcast((tiles, [i[:2] for i in items]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, names = shared.value
        best = Best(len(names), k)
        for whole in batches:
            for b in (whole.slice(i, TILE_DOCS) for i in range(0, whole.num_rows, TILE_DOCS)):
                n, words, counts = b.column(1).to_numpy(), b.column(2), b.column(3)
                doc = np.repeat(np.arange(b.num_rows), np.diff(words.offsets.to_numpy()))
                m = 25 + 75 * n * total // length
                times = counts.flatten().to_numpy().astype(np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 8 * m[doc])
                best.add(b.column(0).to_numpy(), tile_scores(tiles, len(names), doc, words.flatten().to_numpy(), impact, b.num_rows))
        of = [names[q] for q in best.question.tolist()]
        columns = [pa.array([o[0] for o in of], pa.int64()), pa.array([o[1] for o in of], pa.string()), pa.array(best.id), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, names=["number", "item", "id", "score"])

    return counted.where("n > 0 and size(words) > 0 and id is not null").mapInArrow(rows, "number long, item string, id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item's text best: (item_id, rank, id, score), only scores above 0.

    Rare words weigh more, a word's repeats in a document count less each time, and long documents
    need more of them. Equal scores go by ascending id, which has to be a whole number. Documents
    without an id count in the statistics but aren't ranked; rows that repeat an id are ranked one by one, and
    so are items that share an id. Null texts have no words. Items are read in blocks of bounded size,
    each of which is compared with all documents.
    """
    ship_package(docs.sparkSession)
    read = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    asked = items.select(F.monotonically_increasing_id().alias("number"), F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    asked = stored(asked, "items")
    blocks = -(-(asked.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS) or 1
    block = F.pmod(F.xxhash64("number"), F.lit(blocks))
    found = [search_block(read, [tuple(r) for r in asked.where(block == b).collect()], k) for b in range(blocks)]
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(items.schema[item_id].dataType).alias(item_id), "rank", F.col("id").alias(id), "score")
