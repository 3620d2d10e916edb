"""Mixing of sources to token targets by entropy balancing.

Of all ways to reweight the documents so that each source gives its target number of words,
the one closest to the corpus as it is (in relative entropy) multiplies each document's rate
by the exponential of its size times a factor of its source. Newton steps on the convex dual find
these factors. Rates are then rounded to whole copies whose words still add up to the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviary.llm.storage import stored
from aviary.session import ship_package

RANKED = 4096  # documents of one source and size that a task ranks together
NEWTON_STEPS = 60
TOLERANCE = 1e-3  # of a source's target; rounding takes up the rest


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size) with ``target``: ``share`` of all sizes dealt to the sources by weight.

    ``weights`` repeat over the sources in code-point order, null last. A target stops at ``most`` times its
    source's size, and what is left goes to the others by weight. The table has one row per source, so it
    is ranked in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1).cast("double")
    cap = F.col("source_size") * F.lit(float(most))
    ranked = sources.withColumn("weight", weight).withColumn("cap", cap)
    upwards = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(share)) - (F.sum("cap").over(upwards.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    level = left / F.sum("weight").over(upwards.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", level)  # rises until the first source that isn't full, then falls
    target = F.least("cap", F.max("level").over(every) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def tilts(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with ``tilt``: a document of size s in the source has the rate exp(tilt * s / mean size), ``most`` at the highest.

    ``sizes`` has the number n of documents by source and size. A step sums the words that the present rates give
    and their slope for all sources at once; one that leaves the known bounds is replaced by halving them.
    """
    mean = sizes.groupBy(F.col("source").alias("of")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = targets.join(mean, F.col("source").eqNullSafe(F.col("of"))).drop("of").where("mean > 0")
    first = F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-6)))
    state = state.select("*", first.alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(False).alias("done"))
    full = F.col("target") >= F.col("source_size") * (most - 1e-9)
    state = stored(state.withColumn("tilt", F.when(full, 1e6).otherwise(F.col("tilt"))).withColumn("done", full), "tilts")
    for _ in range(NEWTON_STEPS):
        if state.where("not done").isEmpty():
            break
        now = state.select(F.col("source").alias("of"), "tilt", "mean")
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("tilt") * x, F.lit(50.0)))
        words = F.col("size") * F.col("n")
        sums = sizes.join(now, F.col("source").eqNullSafe(F.col("of"))).groupBy(F.col("of")).agg(
            F.sum(words * F.least(rate, F.lit(float(most)))).alias("words"), F.sum(F.when(rate < most, words * rate * x).otherwise(0.0)).alias("slope")
        )
        gap = F.col("words") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap >= 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - gap / F.when(F.col("slope") > 0, F.col("slope"))
        middle = F.when(low <= -1e6, high * 2 - 1).when(high >= 1e6, low * 2 + 1).otherwise((low + high) / 2)
        done = F.col("done") | (F.abs(gap) <= F.col("target") * TOLERANCE)
        tilt = F.when(done, F.col("tilt")).otherwise(F.when((step > low) & (step < high), step).otherwise(middle))
        state = stored(
            state.join(sums, F.col("source").eqNullSafe(F.col("of"))).select(
                "source", "source_size", "target", "mean", tilt.alias("tilt"), low.alias("low"), high.alias("high"), done.alias("done")
            ),
            "tilts",
        )
    return state


def rounded(group: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for each size of one source, largest first; each size makes up for what those before it took too much or too little."""
    group = group.sort_values("size", ascending=False)
    size, n = group["size"].to_numpy(), group["n"].to_numpy()
    words = size * n * np.minimum(np.exp(np.minimum(group["tilt"] * size / group["mean"], 50)), most).to_numpy()
    due, copies = 0.0, []
    for s, k, want in zip(size.tolist(), n.tolist(), (words * group["target"].iloc[0] / max(words.sum(), 1e-9)).tolist()):
        due += want
        copies.append(min(most * k, max(0, round(due / s))))
        due -= copies[-1] * s
    return group[["source", "size", "n"]].assign(copies=copies)


def mix(docs: DataFrame, id: str, source: str, size: str, weights: list[int], share: float = 1.5, most: int = 2) -> DataFrame:
    """(row, size, source_size, target, copies) for every document: how often the mix takes it, at most ``most`` times.

    ``row`` holds the columns of ``docs``. Documents enter the fit as counts by source and size only, so a source may
    hold any share of them; its rounding is bounded by its number of different sizes. Documents of size 0 add nothing and are
    taken once. Which of several equally large documents are taken depends on a hash of their id. A null source is a source.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id).alias("id"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"))
    sizes = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(totals, weights, share, most), "targets")
    fitted = tilts(sizes, targets, most).select(F.col("source").alias("of"), "target", "tilt", "mean")
    known = sizes.where("size > 0").join(fitted, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    schema = known.select("source", "size", "n", F.lit(0).cast("long").alias("copies")).schema
    dealt = stored(known.groupBy("source").applyInPandas(lambda group: rounded(group, most), schema), "copies")
    dealt = dealt.select(F.col("source").alias("of"), F.col("size").alias("at"), "n", F.col("copies").alias("all_copies"))
    rows = rows.join(dealt, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at")), "left")
    part = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.ceil(F.col("n") / RANKED)))
    group = Window.partitionBy("source", "size", part)
    rank = F.row_number().over(group.orderBy(F.xxhash64("id", F.lit(1)), "id"))
    rows = rows.withColumn("rank", rank).withColumn("here", F.count(F.lit(1)).over(group))
    mine = F.round(F.col("all_copies") * F.col("here") / F.col("n")).cast("long")
    copies = F.floor(mine / F.col("here")) + (F.col("rank") <= mine % F.col("here")).cast("long")
    named = targets.select(F.col("source").alias("from"), "source_size", "target")
    return rows.withColumn("copies", F.coalesce(copies, F.lit(1))).join(named, F.col("source").eqNullSafe(F.col("from"))).select("row", "size", "source_size", "target", "copies")
