"""Passages that occur more than once among all documents, found exactly and removed.

A passage of ``length`` bytes counts as repeated if it starts anywhere else. The search
looks at every such window, but moves few of them. Each window is assigned to the smallest hash of
the short strings in it, its anchor. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so a text falls into zones of windows. An anchor that occurs once proves a whole
zone unique; a zone that occurs twice as it is, repeated. The zones in between, at the
edges of passages, are settled by a distributed merge sort: tasks sort the windows of each zone,
exchange them as front-coded runs, and merge the runs of an anchor without comparing
again what neighbours are known to share. Equal windows then stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.llm.storage import stored
from aviary.session import ship_package

SHORT = 32  # bytes of the strings whose hashes are anchors
ZONES = 20_000  # different zones that a task compares


def zones(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, hash of the zone's bytes, first window, number of windows) of each zone of a text."""
    starts = len(raw) - length + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 4
    words = np.empty(len(raw) + 8, np.uint64)
    padded = raw + bytes(16)
    for i in range(8):  # the eight bytes from each position on
        part = np.frombuffer(padded, "<u8", (len(padded) - i) // 8, i)
        words[i::8] = part[: len(words[i::8])]
    n, odd = len(raw) - SHORT + 1, np.uint64(0x9E3779B97F4A7C15)
    hashes = words[:n] * odd
    for i in range(8, SHORT, 8):
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ words[i : i + n]) * odd
    hashes ^= hashes >> np.uint64(32)
    # minima over windows: of equal hashes the leftmost, as positions fill the lower half
    wide = length - SHORT + 1
    ranked = np.full(-(-n // wide) * wide, ~np.uint64(0))
    ranked[:n] = (hashes << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    rows = ranked.reshape(-1, wide)
    left, right = np.minimum.accumulate(rows, 1).ravel(), np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    at = (np.minimum(right[:starts], left[wide - 1 : wide - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, starts))
    contents = [xxhash.xxh3_64_intdigest(raw[a : a + k - 1 + length]) for a, k in zip(first.tolist(), count.tolist())]
    return hashes[at[first]].view(np.int64), np.array(contents, np.uint64).view(np.int64), first, count


def common(a: bytes, b: bytes, known: int) -> int:
    """Number of leading bytes that two strings of one length share; ``known`` of them are not compared again."""
    if a == b:
        return len(a)
    while True:
        gap = int.from_bytes(a[known : known + 16], "little") ^ int.from_bytes(b[known : known + 16], "little")
        if gap:
            return known + ((gap & -gap).bit_length() - 1) // 8
        known += 16


def sorted_runs(zone: bytes, length: int, parts: int) -> Iterator[tuple[int, bytes]]:
    """(part, run) with the zone's windows in sorted order, equal windows in the same part.

    A run is front-coded: the windows' places in the zone, and then how many bytes each shares with the one
    before it. The rest of a window is read from the zone itself, as windows overlap.
    """
    windows = [zone[i : i + length] for i in range(len(zone) - length + 1)]
    part = [xxhash.xxh3_64_intdigest(w) % parts for w in windows] if parts > 1 else [0] * len(windows)
    every = sorted(range(len(windows)), key=windows.__getitem__)
    for p in set(part):
        order = [i for i in every if part[i] == p]
        shared = [0, *(common(windows[i], windows[j], 0) for i, j in zip(order, order[1:]))]
        yield p, np.array([order, shared], np.min_scalar_type(length)).tobytes()


def merge_runs(zones: list[bytes], runs: list[bytes], length: int) -> list[bytearray]:
    """Merge sorted runs by a loser tree; for each zone, a 1 at every window that has an equal one.

    ``known`` holds how many bytes the head of a run shares with the window merged last. The head that shares more
    comes first, so only heads that share equally many are compared, from the first unknown byte on.
    """
    count = len(zones)
    codes = [np.frombuffer(r, np.min_scalar_type(length)).reshape(2, -1).tolist() for r in runs]
    head = [z[order[0] : order[0] + length] for z, (order, _) in zip(zones, codes)]
    known, at, losers = [0] * count, [0] * count, [-1] * count
    equal = [bytearray(len(z) - length + 1) for z in zones]

    def rise(run: int) -> int:
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other < 0:  # the tree is still being filled
                losers[node] = run
                return run
            a, b = known[run], known[other]
            if a == b >= 0:
                n = common(head[run], head[other], a)
                if head[run][n : n + 1] > head[other][n : n + 1]:
                    known[run], losers[node], run = n, run, other
                else:
                    known[other] = n
            elif a < b:
                losers[node], run = run, other
            node //= 2
        return run

    for run in range(count):
        first = rise(run)
    run, before = first, (0, 0)
    while known[run] >= 0:
        order, shared = codes[run]
        i = at[run]
        if known[run] == length:
            equal[run][order[i]] = equal[before[0]][before[1]] = 1
        before = run, order[i]
        at[run] = i = i + 1
        if i < len(order):
            head[run], known[run] = zones[run][order[i] : order[i] + length], shared[i]
        else:
            known[run] = -1
        run = rise(run)
    return equal


def repeated_windows(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """(anchor, content, first, last) for each row of windows that also occur in another zone with their anchor."""
    group = group.sort_values("anchor", ignore_index=True)
    zones, runs = group["zone"].tolist(), group["run"].tolist()
    edges = [*np.flatnonzero(np.diff(group["anchor"], prepend=group["anchor"].iloc[0]) != 0).tolist(), len(group)]
    found = []
    for a, b in zip([0, *edges], edges):
        for i, equal in enumerate(merge_runs(zones[a:b], runs[a:b], length), a):
            if any(equal):
                steps = np.diff(np.frombuffer(equal, np.int8), prepend=0, append=0)
                found += [(i, first, end - 1) for first, end in zip(np.flatnonzero(steps == 1).tolist(), np.flatnonzero(steps == -1).tolist())]
    row, first, last = np.array(found, np.int64).reshape(-1, 3).T
    return pd.DataFrame({"anchor": group["anchor"].to_numpy()[row], "content": group["content"].to_numpy()[row], "first": first, "last": last})


def cut(raw: bytes, runs: list[tuple[int, int]], length: int) -> tuple[bytes, list[dict]]:
    """What is left without the windows of ``runs`` (first, last), and the removed spans."""
    spans: list[dict] = []
    for first, last in sorted(runs):
        if spans and first <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], last + length)
        else:
            spans.append({"start": first, "end": last + length})
    ends = [0, *(s["end"] for s in spans)]
    return b"".join(raw[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(raw)])), spans


def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """(id, n_bytes, spans, kept): each text's UTF-8 bytes without all that a repeated string of ``length`` bytes covers.

    ``spans`` are the removed runs as (start, end). Strings are judged on the input, overlaps included, within a document as
    well as between documents, and never across their ends. A null text is empty. Of repeated rows each counts as a
    place of its own, so all of them lose their text. Zones count as equal if their 64-bit hashes are; windows are compared byte by byte.
    """
    ship_package(docs.sparkSession)
    raw = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = docs.select(F.col(id).alias("id"), F.xxhash64(raw).alias("text_hash"), F.encode(raw, "UTF-8").alias("raw"))
    kind = docs.schema["id"].dataType.simpleString()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [zones(bytes(r), length) for r in f["raw"]]
            rows = f[["id", "text_hash"]].iloc[np.repeat(np.arange(len(f)), [len(z[0]) for z in found])].reset_index(drop=True)
            yield rows.assign(**{c: np.concatenate([z[i] for z in found]) for i, c in enumerate(("anchor", "content", "start", "windows"))})

    every = stored(docs.mapInPandas(find, f"id {kind}, text_hash long, anchor long, content long, start int, windows int"), "zones")
    anchors = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
    anchors = stored(anchors.where("n > 1"), "anchors")  # from files, so that adaptive execution may split the join at an anchor that many places share
    shared = stored(every.join(anchors, "anchor").drop("n"), "shared")
    contents = stored(shared.where("mixed").groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "text_hash", "start", "windows")).alias("of")), "contents")

    # one text of each zone content, fetched from one of the documents that hold it
    wanted = contents.select("of.id", "of.text_hash", F.struct("anchor", "content", "of.start", "of.windows").alias("zone"))
    wanted = wanted.groupBy("id", "text_hash").agg(F.collect_list("zone").alias("zones"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["text_hash"] == b["text_hash"])
    texts = docs.join(wanted, same(docs, wanted)).select("raw", F.explode("zones").alias("zone"))
    texts = texts.select("zone.anchor", "zone.content", F.expr(f"substring(raw, zone.start + 1, zone.windows + {length - 1})").alias("zone"))
    texts = stored(texts, "texts").dropDuplicates(["anchor", "content"])
    groups = max(1, -(-contents.count() // ZONES))
    crowds = contents.groupBy("anchor").count().where(F.col("count") > ZONES).select("anchor", F.ceil(F.col("count") / ZONES).cast("int").alias("parts"))
    dealt = texts.join(crowds, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.select("anchor", "content", "zone", "parts", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            runs = [(i, *run) for i, (zone, parts) in enumerate(zip(f["zone"], f["parts"])) for run in sorted_runs(zone, length, parts)]
            row, part, run = zip(*runs) if runs else ((), (), ())
            yield f[["anchor", "content", "zone", "group"]].iloc[list(row)].assign(part=np.array(part, np.int32), run=list(run))

    dealt = dealt.mapInPandas(sort, "anchor long, content long, zone binary, group long, part int, run binary")
    edges = dealt.groupBy("group", "part").applyInPandas(lambda g: repeated_windows(g, length), "anchor long, content long, first int, last int")
    whole = contents.where("copies > 1").select("anchor", "content", F.lit(0).alias("first"), (F.col("of.windows") - 1).alias("last"))
    runs = stored(edges.unionByName(whole), "runs")

    found = shared.where("mixed").join(runs, ["anchor", "content"]).select("id", "text_hash", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    found = found.unionByName(shared.where("not mixed").select("id", "text_hash", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")))
    by_text = found.distinct().groupBy("id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    by_text = stored(by_text, "spans").withColumnsRenamed({"id": "of", "text_hash": "hash"})

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            done = [cut(bytes(r), [] if runs is None else [(x["first"], x["last"]) for x in runs], length) for r, runs in zip(f["raw"], f["runs"])]
            yield pd.DataFrame({"id": f["id"], "n_bytes": f["raw"].map(len), "spans": [s for _, s in done], "kept": [k for k, _ in done]})

    marked = docs.join(by_text, docs["id"].eqNullSafe(by_text["of"]) & (docs["text_hash"] == by_text["hash"]), "left").select("id", "raw", "runs")
    return marked.mapInPandas(remove, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id)
