"""Packing of documents into token windows of one length.

Whole windows are cut from a document as they come. What remains of the documents is
dealt into windows by Karmarkar-Karp differencing: partial partitions are merged two at a
time, the fullest window of one with the emptiest of the other, which leaves windows of
nearly equal sums. If one of them exceeds its capacity, the same pieces are dealt into
one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.llm.tokens import text_tokenizer
from aviary.session import ship_package

POOL_WINDOWS = 64  # windows that are balanced against each other
SPARE = 16  # tokens a window may lack on average, so that nearly equal sums still fit


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing into ``windows`` nearly equal sums."""
    heap, joined, nodes = [], [], len(sizes)
    for i, size in enumerate(sizes.tolist()):
        sums, holds = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], holds[-1] = size, i
        heap.append((-size, i, sums, holds))
    heapq.heapify(heap)
    age = nodes
    while len(heap) > 1:
        _, _, a, x = heapq.heappop(heap)
        _, _, b, y = heapq.heappop(heap)
        sums, y = a + b[::-1], y[::-1]
        holds = np.where(x < 0, y, x)
        both = np.flatnonzero((x >= 0) & (y >= 0))
        holds[both] = np.arange(nodes, nodes + len(both))
        joined.append((x[both], y[both]))
        nodes += len(both)
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        age += 1
        heapq.heappush(heap, (-int(sums[-1]), age, sums, holds[order]))
    window = np.zeros(nodes, np.int64)
    top = heap[0][3]
    window[top[top >= 0]] = np.flatnonzero(top >= 0)
    for x, y in reversed(joined):  # a node's window goes to the two it was made of
        nodes -= len(x)
        window[x] = window[y] = window[nodes : nodes + len(x)]
    return window[: len(sizes)]


def balanced(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, with as few windows as differencing can fill without exceeding ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        dealt = differencing(sizes, windows)
        if np.bincount(dealt, sizes).max() <= capacity:
            return dealt
        windows += 1


class Packer:
    """Collects the pieces of one task and gives rows (id, start, length, token_ids, doc_tokens, sequence_id, offset)."""

    def __init__(self, window: int, piece: int, first_sequence: int):
        self.window, self.piece, self.next = window, piece, first_sequence
        self.pool: list[tuple] = []
        self.tokens = 0

    def add(self, id, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield id, start, self.window, ids[4 * start : 4 * (start + self.window)], total, self.next, 0
            self.next += 1
        parts = -(-(total - whole) // self.piece)
        cuts = [whole + (total - whole) * i // parts for i in range(parts + 1)] if parts else []
        for start, end in zip(cuts, cuts[1:]):
            if self.tokens + end - start > POOL_WINDOWS * (self.window - min(SPARE, self.window // 64)):
                yield from self.flush()
            self.pool.append((id, start, end - start, ids[4 * start : 4 * end], total))
            self.tokens += end - start

    def flush(self) -> Iterator[tuple]:
        if self.pool:
            dealt = balanced(np.array([p[2] for p in self.pool]), self.window)
            used, offset = {}, {}
            for piece, window in zip(self.pool, dealt.tolist()):
                sequence = used.setdefault(window, self.next + len(used))
                yield *piece, sequence, offset.get(window, 0)
                offset[window] = offset.get(window, 0) + piece[2]
            self.next += len(used)
            self.pool, self.tokens = [], 0


def pack(
    docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1, piece: int = 512
) -> DataFrame:
    """Cut all documents into pieces and pack these into sequences of at most ``window`` tokens.

    A document is the ids of its whole text and then ``end_id``, so an empty or null text is one
    token. Returns a row per piece: the id, ``start`` (tokens of the document before it),
    ``length``, ``token_ids`` (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. What a document has beyond whole windows is cut into equal parts of
    at most ``piece`` tokens: small parts balance better and pad less. Rows that repeat an id are
    packed each for itself. A task packs its own rows, so nothing is shuffled, and a repeated
    task gives the same sequences.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.select(id).schema[0].dataType.simpleString()
    schema = f"`{id}` {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    columns = [id, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_tokenizer(ranks.value)
        end = np.array([end_id], "<u4").tobytes()
        packer, held, size, types = Packer(window, piece, TaskContext.get().partitionId() << 40), [], 0, None

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=columns)

        for b in batches:
            types = [b.schema.types[0], pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc, content in zip(b.column(0), b.column(1)):
                for row in packer.add(doc.as_py(), encode(content.as_py()) + end):
                    held.append(row)
                    size += row[2]
                    if size > 1_000_000:
                        yield batch()
                        held, size = [], 0
        held += packer.flush()
        if held:
            yield batch()

    return docs.select(F.col(id), F.col(text).cast("string")).mapInArrow(rows, schema)
