"""Searches among embedding vectors: near-duplicates by cosine, and the highest inner products.

Both deal vectors into blocks of bounded size and compare two blocks in one task. A cheap
integer approximation decides with a proven error bound which pairs need exact numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aviary.llm.components import components, spanning_links
from aviary.llm.storage import stored
from aviary.session import ship_package

BLOCK = 8192  # vectors in a block
ROWS = 256  # of these, compared with the other block at a time
LINK_BUFFER = 1_000_000


def packed(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(item, value) with the vector's components as 64-bit floats in bytes; null where the vector
    is null or holds a null or non-finite component."""
    ship_package(vectors.sparkSession)

    def pack(v) -> bytes | None:
        v = None if v is None else np.array(v, np.float64) + 0.0  # null becomes NaN, -0.0 becomes 0.0
        return v.tobytes() if v is not None and np.isfinite(v).all() else None

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"item": f["item"], "value": [pack(v) for v in f["value"]]})

    return vectors.select(F.col(id).cast("long").alias("item"), F.col(vector).alias("value")).mapInPandas(rows, "item long, value binary")


def matrix(values) -> np.ndarray:
    return np.frombuffer(b"".join(values)).reshape(len(values), -1)


def unit_rows(m: np.ndarray) -> np.ndarray:
    """Rows of length 1. A power of two first brings each row near 1, as squares of extreme components have no place in 64 bits."""
    near = np.ldexp(m, -np.frexp(np.abs(m).max(1, keepdims=True))[1])
    return near / np.linalg.norm(near, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the length of what each loses by them."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-12


def similar(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the pairs of rows of ``a`` and ``b`` with a cosine of at least ``least``, for some rows of ``a`` at a time.

    With x = x' + e and y = y' + f, of which x' and y' are the scaled codes, the product xy
    differs from x'y' by at most |e||y'| + |f|. Only pairs that this leaves open are computed in full.
    """
    a, b = unit_rows(a), unit_rows(b)
    (p, s, e), (q, t, f) = quantised(a), quantised(b)
    q = q.astype(np.float32).T  # sums of up to 1,040 products of codes are exact in 32 bits
    most, widest = f.max(), t.max()
    for i in range(0, len(a), ROWS):
        rows = slice(i, i + ROWS)
        part = p[rows].astype(np.float32)
        tile = sum(part[:, d : d + 1024] @ q[d : d + 1024] for d in range(0, len(q), 1024))
        low = least - 1e-9 - e[rows] * (1 + most) - most
        x, y = np.nonzero(tile >= np.where(low > 0, low / (s[rows] * widest) * (1 - 1e-6), -np.inf)[:, None])
        near = tile[x, y] * (s[rows][x] * t[y]) >= least - 1e-9 - e[rows][x] * (1 + f[y]) - f[y]
        x, y = x[near], y[near]
        if len(x) > tile.size // 16:
            exact = (a[rows] @ b.T)[x, y]
        else:
            exact = np.concatenate([np.einsum("ij,ij->i", a[rows][x[k : k + 50_000]], b[y[k : k + 50_000]]) for k in range(0, len(x) or 1, 50_000)])
        yield x[exact >= least] + i, y[exact >= least]


def block_links(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """(item, links, root) of the items of two blocks, or of one, that have links in the other."""
    one = (block["low"] == block["high"]).iloc[0]
    left = np.flatnonzero(block["own"] == block["low"])
    right = left if one else np.flatnonzero(block["own"] == block["high"])
    if not len(left) or not len(right):
        return pd.DataFrame({"item": [], "links": [], "root": []})
    items, copies, links = block["item"].to_numpy(), block["copies"].to_numpy(), np.zeros(len(block), np.int64)
    a, b, n = [left[:0]], [left[:0]], 0
    for x, y in similar(matrix(block["value"].iloc[left]), matrix(block["value"].iloc[right]), least):
        x, y = left[x], right[y]
        x, y = x[x != y], y[x != y]
        links += np.bincount(x, copies[y], len(block)).astype(np.int64)
        links += 0 if one else np.bincount(y, copies[x], len(block)).astype(np.int64)
        a.append(items[x])
        b.append(items[y])
        n += len(x)
        if n > LINK_BUFFER:
            x, y = spanning_links(np.concatenate(a), np.concatenate(b))
            a, b, n = [x], [y], 0
    root = dict(zip(*(v.tolist() for v in spanning_links(np.concatenate(a), np.concatenate(b)))))
    with_links = np.flatnonzero(links)
    return pd.DataFrame({"item": items[with_links], "links": links[with_links], "root": [root.get(i, i) for i in items[with_links].tolist()]})


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """(id, n_links, component_id, kept) for every vector: how many others have a cosine of at least
    ``least`` with it, the smallest id reachable over such links, and whether that is its own.

    Vectors that are null or zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths. Equal vectors are compared once and counted as often as they
    occur, so no crowd of copies is spelled out as pairs.
    """
    every = stored(packed(vectors, id, vector), "vectors")
    usable = every.where("hex(value) rlike '[1-9A-F]'")
    distinct = stored(usable.groupBy("value").agg(F.min("item").alias("item"), F.count(F.lit(1)).alias("copies")), "distinct")
    blocks = F.lit(max(1, -(-distinct.count() // BLOCK)))
    pairs = (
        distinct.withColumn("own", F.pmod(F.xxhash64("value"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))
        .select("item", "copies", "value", "own", F.length("value").alias("size"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    found = stored(
        pairs.groupBy("size", "low", "high").applyInPandas(lambda block: block_links(block, least), "item long, links long, root long"), "links"
    )
    classes = components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    of_value = stored(
        distinct.join(links, "item", "left").join(classes, "item", "left").select(
            "value", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("component_id")
        ),
        "classes",
    )
    component = F.coalesce("component_id", "item")
    return every.join(of_value, "value", "left").select(
        F.col("item").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("item") == component).alias("kept")
    )


def best_of(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, item, score): the k highest inner products of each query with other rows, smaller ids first among equals.

    Each component of a row lies in one of 256 cells. The cells' middles give a score that
    is off by at most half a cell for each unit of the query, so the best score a row can
    have is known without its exact vector. ``read_in_order`` reads these.
    """
    q, x = matrix(queries["value"]), matrix(rows["value"])
    ids = rows["item"].to_numpy()
    largest = np.abs(q).max(initial=0) * max(1, x.shape[1]) * np.abs(x).max(initial=0)
    low, high = x.min(initial=0), x.max(initial=0)
    width = max((high - low) / 255, 1e-300)
    cells = np.minimum((x - low) / width, 255).astype(np.uint8)
    middles = np.ascontiguousarray((cells * width + low + width / 2).astype(np.float32).T)
    weight = np.abs(q).sum(1)
    slack = weight * (width + (x.shape[1] + 4) * 2.0**-22 * max(abs(low), abs(high), width))
    out = []
    for i in range(0, len(q), ROWS):
        part = q[i : i + ROWS]
        if largest < 1e37:
            bounds = (part.astype(np.float32) @ middles).astype(np.float64) + slack[i : i + ROWS, None]
        else:  # no place in 32-bit floats
            bounds = np.full((len(part), len(x)), np.inf)
        for query, own, bound in zip(part, queries["item"].iloc[i : i + ROWS], bounds):
            bound[ids == own] = -np.inf
            out += [(own, *found) for found in read_in_order(query, x, ids, bound, k, largest > 2**52)]
    return pd.DataFrame(out, columns=["query_id", "item", "score"])


def read_in_order(query: np.ndarray, x: np.ndarray, ids: np.ndarray, bound: np.ndarray, k: int, wide: bool) -> list[tuple[int, int]]:
    """The k best (id, score), from exact vectors read by falling ``bound`` until no other row can reach the kth score.

    ``wide`` products are summed as whole numbers of any size.
    """
    at, scores, kth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), -np.inf, 4 * k
    while len(near := np.flatnonzero((bound >= kth) & (bound > -np.inf))):
        if len(near) > step:
            near = near[np.argpartition(-bound[near], step)[:step]]
        bound[near] = -np.inf
        if wide:
            exact = np.array([max(-(2**63), min(2**63 - 1, sum(int(a) * int(b) for a, b in zip(query, x[r])))) for r in near], np.int64)
        else:
            exact = (x[near] @ query).astype(np.int64)
        at, scores = np.concatenate([at, near]), np.concatenate([scores, exact])
        best = np.lexsort((ids[at], ~scores))[:k]  # ~ turns the order round, also for the smallest number
        at, scores, step = at[best], scores[best], 4 * step
        if len(at) == k and scores[-1] > -(2**63):
            kth = float(scores[-1])
    return list(zip(ids[at].tolist(), scores.tolist()))


def top_products(vectors: DataFrame, is_query, id: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, id, score): for each row for which ``is_query`` holds, the ``k`` other rows with
    the highest inner product of components floor(``scale`` * x); equal scores go to the smaller id.

    All rows are searched, in blocks. Vectors that are null or hold null or non-finite components take
    no part, and vectors of different lengths have no product. A query with fewer other rows has fewer results.
    A score beyond 64 bits counts as the largest or smallest number of 64 bits.
    """
    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f.assign(value=[np.floor(np.clip(np.frombuffer(v), -1e300, 1e300) * scale).tobytes() for v in f["value"]])

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "item": [], "score": []})
        return best_of(block[asks], block[~asks], k)

    rows = packed(vectors, id, vector).where("value is not null").mapInPandas(whole, "item long, value binary")
    rows = stored(rows.withColumn("size", F.length("value")), "vectors")
    queries = rows.where(is_query(F.col("item")))
    n, m = (F.lit(max(1, -(-df.count() // size))).cast("long") for df, size in ((rows, BLOCK), (queries, BLOCK // 4)))
    mine = F.xxhash64("item")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    dealt = rows.select("*", F.pmod(mine, n).alias("block"), every(m).alias("part"), F.lit(False).alias("asks")).unionByName(
        queries.select("*", every(n).alias("block"), F.pmod(mine, m).alias("part"), F.lit(True).alias("asks"))
    )
    found = dealt.groupBy("size", "block", "part").applyInPandas(search, "query_id long, item long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("item").alias(id), "score")
