"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit for each bit that is set in over half of its
shingles' hashes. Documents link when their fingerprints differ in few bits.

The search never compares all fingerprints. Each is cut into parts, and each part into
two-bit segments whose numbers of set bits make a point of a grid. Two fingerprints whose
points lie d apart in Manhattan distance differ in at least d bits, and of ``max_bits``
differing bits one of the parts holds at most ``max_bits // parts``. So it is enough to
look, part by part, into the cell of the point and the cells within that distance, and
then to count the differing bits exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.llm.components import components, spanning_links
from aviary.llm.storage import stored, unused_name
from aviary.session import ship_package

SEED = 42
CELL_BLOCK = 4096  # fingerprints of one cell that a task compares with each other at a time
LINK_BUFFER = 1_000_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line, h = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return h(line, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: -shingle].tolist()]
    hashes = np.array([h(line[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` without its text, with the fingerprint of the whole text as a signed long.

    A null or blank text has the fingerprint 0. Words are runs of anything but ASCII white
    space; only A-Z are lower-cased. A text of fewer words than ``shingle`` counts as one shingle.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(text)
    schema = kept.select("*", F.lit(0).cast("long").alias(name)).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.binary())
            values = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values)], names=[*batch.schema.names[:-1], name])

    return docs.select(*kept.columns, F.col(text).cast("string")).mapInArrow(rows, schema)


def _cells(values: np.ndarray, parts: int, near: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (index into ``values``, cell, whether the row only looks into the cell).

    Points an odd distance apart have bit counts of different parity. So only even points
    look into the cells round their own, and only at odd distances from it as well as even
    ones when ``near`` exceeds one.
    """
    where, cells, looking = [], [], []
    width = 64 // parts
    segments = width // 2
    moves = [()] + [m for n in range(1, near + 1) for m in combinations_with_replacement(range(-segments, segments), n)]
    moves = [m for m in moves if not any(-1 - x in m for x in m)]  # there and back again is a shorter move
    for part in range(parts):
        bits = (values >> np.uint64(part * width)) & np.uint64((1 << width) - 1)
        fives = np.uint64(0x5555555555555555)
        counts = (bits & fives) + ((bits >> np.uint64(1)) & fives)  # two bits for each segment: 0, 1 or 2
        even = np.bitwise_count(bits) % 2 == 0
        for move in moves:
            ok, to = (np.ones(len(values), bool) if len(move) % 2 == 0 else even.copy()), counts.copy()
            for m in move:
                shift = np.uint64(2 * (m if m >= 0 else -1 - m))
                now = (to >> shift) & np.uint64(3)
                ok &= now < 2 if m >= 0 else now > 0
                to = np.where(ok, to + (np.uint64(1) << shift) if m >= 0 else to - (np.uint64(1) << shift), to)
            at = np.flatnonzero(ok)
            where.append(at)
            cells.append((to[at] * np.uint64(parts) + np.uint64(part)).view(np.int64) if width < 64 else to[at].view(np.int64))
            looking.append(np.full(len(at), bool(move)))
    return np.concatenate(where), np.concatenate(cells), np.concatenate(looking)


def _linked(cell: np.ndarray, value: np.ndarray, item: np.ndarray, looking: np.ndarray, max_bits: int):
    """Spanning links among items of the same cell (rows sorted by cell) at ``max_bits`` or fewer differing bits."""
    a, b, n = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    at = np.flatnonzero(cell[:-1] == cell[1:])
    step = 1
    while len(at):
        to = at + step
        hit = (np.bitwise_count(value[at] ^ value[to]) <= max_bits) & ~(looking[at] & looking[to])
        a.append(item[at[hit]])
        b.append(item[to[hit]])
        n += int(hit.sum())
        if n > LINK_BUFFER:
            x, y = spanning_links(np.concatenate(a), np.concatenate(b))
            a, b, n = [x], [y], 0
        step += 1
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
    return spanning_links(np.concatenate(a), np.concatenate(b))


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, parts: int = 2) -> DataFrame:
    """Links (a, b) that connect all ``distinct`` fingerprints (item, value) at ``max_bits`` or fewer
    differing bits, directly or over others.

    A cell that holds more than ``CELL_BLOCK`` fingerprints is dealt out as pairs of blocks, so
    a crowd of near copies neither fills one task nor yields all of its pairs.
    """
    near = max_bits // parts

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for i in range(0, len(f), 50_000):
                part = f.iloc[i : i + 50_000]
                at, cell, looking = _cells(part["value"].to_numpy(np.int64).view(np.uint64), parts, near)
                yield pd.DataFrame({"cell": cell, "item": part["item"].to_numpy()[at], "value": part["value"].to_numpy()[at], "looking": looking})

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for f in frames:
            f = f if rest is None else pd.concat([rest, f], ignore_index=True)
            keys = f[["cell", "low", "high"]].to_numpy()
            new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])
            group = np.cumsum(new)
            last = int(np.flatnonzero(new)[-1])  # the last group may go on in the next batch
            rest = f.iloc[last:]
            if last:
                a, b = _linked(group[:last], f["value"].to_numpy()[:last].view(np.uint64), f["item"].to_numpy()[:last], f["looking"].to_numpy()[:last], max_bits)
                yield pd.DataFrame({"a": a, "b": b})
        if rest is not None:
            a, b = _linked(np.zeros(len(rest), int), rest["value"].to_numpy().view(np.uint64), rest["item"].to_numpy(), rest["looking"].to_numpy(), max_bits)
            yield pd.DataFrame({"a": a, "b": b})

    cells = stored(distinct.select("item", "value").mapInPandas(spread, "cell long, item long, value long, looking boolean"), "cells")
    crowds = cells.groupBy("cell").count().where(F.col("count") > CELL_BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / CELL_BLOCK), F.lit(1)).cast("int")
    dealt = (
        cells.join(crowds, "cell", "left")
        .select("cell", "item", "value", "looking", blocks.alias("n"), F.pmod(F.xxhash64("value"), blocks).cast("int").alias("own"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("cell", "item", "value", "looking", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    keys = ["cell", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "a long, b long")


def simhash_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) for every document.

    component_id is the smallest id reachable over fingerprints that differ in ``max_bits``
    bits or fewer, the document's own included. Equal fingerprints, also those of empty and null
    texts, link like any others. Repeated rows stay repeated; an empty table gives no rows.
    """
    marks = stored(fingerprints(docs.select(F.col(id).cast("long").alias("item"), F.col(text).alias("text")), shingle=shingle, name="value"), "fingerprints")
    distinct = stored(marks.groupBy("value").agg(F.min("item").alias("item")), "distinct")
    classes = components(fingerprint_links(distinct, max_bits))
    by_value = stored(
        distinct.join(classes, "item", "left").select("value", F.coalesce("component", "item").alias("component_id")), "classes"
    )
    return marks.join(by_value, "value").select(
        F.col("item").alias(id), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents that share an id without being near copies are told apart by their texts. Of rows that repeat
    both, one stays. Documents with a null id are never compared and all stay.
    """
    known = docs.where(F.col(id).isNotNull())
    digest = unused_name(docs, "digest")
    rows = known.select(F.col(id).cast("long").alias("item"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    marks = fingerprints(rows, shingle=shingle, name="value")
    distinct = stored(marks.groupBy("value").agg(F.min(F.struct("item", "digest")).alias("first")), "distinct")
    classes = components(fingerprint_links(distinct.select(F.col("value").alias("item"), "value"), max_bits))
    grouped = distinct.join(classes, F.col("value") == F.col("item"), "left").groupBy(F.coalesce("component", "value").alias("class"))
    keep = stored(grouped.agg(F.min("first").alias("first")).select(F.col("first.item").alias("kept_id"), F.col("first.digest").alias("kept_digest")), "kept")
    marked = known.withColumn(digest, F.xxhash64(text))
    kept = marked.join(keep, (marked[id] == keep["kept_id"]) & (marked[digest] == keep["kept_digest"]), "left_semi").dropDuplicates([id, digest]).drop(digest)
    return kept.unionByName(docs.where(F.col(id).isNull()))
