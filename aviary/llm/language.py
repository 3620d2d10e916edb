"""Languages of texts and pages from all that speaks for them.

A text's letters say most, but little when it is short. A page also declares a language in its
markup, and pages of a host, of its domain and of an address suffix tend to share one.
Bayes' rule adds these up: the text's likelihood, the declaration's, and a prior from the
other pages of the host, smoothed towards its domain, that towards its suffix, and that
towards the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.llm.storage import stored
from aviary.session import ship_package

BUCKETS = 1 << 14
TRAIN_ROWS = 4000
LEAST_ROWS = 100
WEIGHED_TRIPLES = 40  # neighbouring triples repeat each other, so a text counts as at most so many
SMOOTHING = 5.0  # pages' worth of the level above in each level's prior
DECLARED_RIGHT = 0.9


def triples(text: str | None) -> np.ndarray:
    """Hashed triples of the text's bytes, with anything but letters as a gap."""
    low = "".join(c if c.isalpha() else " " for c in (text or "").lower())
    b = np.frombuffer((" " + " ".join(low.split()) + " ").encode("utf-8", "replace"), np.uint8).astype(np.int64)
    return (b[:-2] * 65_599 + b[1:-1] * 257 + b[2:]) * 40_503 % 1_048_573 % BUCKETS if len(b) > 4 else b[:0]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", train_rows: int = TRAIN_ROWS) -> tuple[list[str], np.ndarray]:
    """All labelled languages, and the log share of each triple in them.

    Each language has an equal share of about ``train_rows`` distinct texts, chosen by a hash, but ``LEAST_ROWS`` at
    least; one with fewer texts has all of them. Copies of a text count once.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    names = sorted(sizes)
    counts = np.full((len(names), BUCKETS), 0.5)
    if names:
        each = max(LEAST_ROWS, train_rows // len(names))
        shares = labelled.sparkSession.createDataFrame([(k, int(min(1.0, each / n) * (1 << 30))) for k, n in sizes.items()], "lang string, below long")
        drawn = known.join(F.broadcast(shares), "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.col("below"))
        rows = drawn.groupBy("lang", "hash").agg(F.min("text").alias("text")).toPandas()
        at = {name: i for i, name in enumerate(names)}
        for name, t in zip(rows["lang"], rows["text"]):
            counts[at[name]] += np.bincount(triples(t), minlength=BUCKETS)
    return names, np.log(counts / counts.sum(1, keepdims=True))


def identify(texts: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``texts`` (key, text, declared, host) as (key, language, confidence).

    ``declared`` is a language tag such as ``de-AT``, and ``host`` an internet host or any other name of a
    source; both may be null. A row without letters, declaration and host gets the most frequent
    language with its share as confidence. If the model knows no language, both results are null.
    """
    ship_package(texts.sparkSession)
    names, logs = model
    if not names:
        return texts.select("key", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))
    fitted = texts.sparkSession.sparkContext.broadcast(logs)
    columns = [f"p{i}" for i in range(len(names))]

    def likelihoods(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            fit = []
            for t in f["text"]:
                found = triples(t)
                one = fitted.value[:, found].mean(1) * min(len(found), WEIGHED_TRIPLES) if len(found) else np.zeros(len(names))
                fit.append(np.exp(one - one.max()) / np.exp(one - one.max()).sum())
            yield pd.concat([f[["key", "declared", "host"]].reset_index(drop=True), pd.DataFrame(fit, columns=columns)], axis=1)

    kind = texts.schema["key"].dataType.simpleString()
    rows = texts.select("key", F.col("text").cast("string"), F.col("declared").cast("string"), F.lower("host").alias("host"))
    rows = stored(rows.mapInPandas(likelihoods, f"key {kind}, declared string, host string, " + ", ".join(f"{c} double" for c in columns)), "likelihoods")

    of_host = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in columns])
    labels = F.split("host", r"\.")
    of_host = of_host.withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), "."))
    of_host = stored(of_host.withColumn("suffix", F.when(F.size(labels) > 1, F.element_at(labels, -1))), "hosts")
    summed = lambda key: of_host.groupBy(*key).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns])
    smooth = lambda c, above: (F.col(c) + SMOOTHING * above) / (F.col("n") + SMOOTHING)
    total = summed([]).first()
    everywhere = [(total[c] + 1) / (total["n"] + len(names)) if total["n"] else 1 / len(names) for c in columns]
    suffix = summed(["suffix"]).select(F.col("suffix").alias("s"), *[smooth(c, F.lit(e)).alias(f"s_{c}") for c, e in zip(columns, everywhere)])
    domain = summed(["suffix", "domain"]).join(suffix, F.col("suffix").eqNullSafe(F.col("s")))
    domain = domain.select(F.col("domain").alias("d"), *[smooth(c, F.col(f"s_{c}")).alias(f"d_{c}") for c in columns])
    hosts = of_host.where("host is not null").join(domain, F.col("domain").eqNullSafe(F.col("d")))
    hosts = stored(hosts.select(F.col("host").alias("h"), "n", *[F.col(c).alias(f"h_{c}") for c in columns], *[f"d_{c}" for c in columns]), "priors")

    told = F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]+)", 1))
    said = lambda name: F.when(told.isin(names), F.when(told == name, math.log(DECLARED_RIGHT)).otherwise(math.log((1 - DECLARED_RIGHT) / max(1, len(names) - 1)))).otherwise(0.0)
    # a page's own text is taken out of its host's sum, or it would count twice
    of_others = lambda c: (F.greatest(F.col(f"h_{c}") - F.col(c), F.lit(0.0)) + SMOOTHING * F.col(f"d_{c}")) / (F.col("n") - 1 + SMOOTHING)
    prior = dict(zip(columns, [F.coalesce(of_others(c), F.lit(e)) for c, e in zip(columns, everywhere)]))
    joined = rows.join(hosts, F.col("host") == F.col("h"), "left")
    scores = [F.struct((F.log(F.col(c) + 1e-12) + F.log(prior[c] + 1e-12) + said(name)).alias("score"), F.lit(name).alias("name")) for c, name in zip(columns, names)]
    scored = joined.select("key", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    mass = F.aggregate("scores", F.lit(0.0), lambda sum, s: sum + F.exp(s.score - F.col("best.score")))
    return scored.select("key", F.col("best.name").alias("language"), (1 / mass).alias("confidence"))
