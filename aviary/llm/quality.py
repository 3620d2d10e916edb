"""Text quality learned without hand labels.

Simple rules vote on each document: good, bad or no opinion. How often they agree shows
how far each can be trusted, which expectation-maximisation works out from the counts of
vote patterns alone. The resulting probabilities label a sample, on which a linear scorer
over hashed features of the text's make-up and its words is fitted. It judges also what no rule
covers: a text in good form whose words are those of bad ones.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.llm.storage import stored, unused_name
from aviary.session import ship_package

BUCKETS = 1024  # for kinds of characters and the rules' measures
WORD_BUCKETS = 2048
WIDTH = BUCKETS + WORD_BUCKETS
WORD_WEIGHT = 0.5
RULES = ("symbols", "capitals", "repeated_words", "frequent_word", "marked_words", "stutter")
FALSE_ALARMS = 0.002  # the rules' limits are set so that at most this share of good documents is called bad by one
TRAIN_ROWS = 10_000


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, 15, np.int64)  # letters outside ASCII
    for k, chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",;:", "!?", "|", "'\"", "()[]{}<>", "-_/\\", "#$%&*+=@^`~"]):
        kinds[list(chars.encode())] = k
    kinds[:9] = kinds[11:13] = kinds[14:32] = kinds[127] = 13
    return kinds


KINDS = _character_kinds()
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def measures(text: str | None) -> tuple[int, np.ndarray]:
    """The rules' votes, as a number of base-3 digits (0 no opinion, 1 bad, 2 good), and the hashed features."""
    raw = (text or "").encode("utf-8", "replace")
    features = np.zeros(WIDTH, np.float32)
    words = raw.split()
    if not words:
        return sum(3**i for i in range(len(RULES))), features
    kinds = KINDS[np.frombuffer(raw, np.uint8)]
    count = np.bincount(kinds, minlength=16)
    letters = max(1, count[0] + count[1] + count[15])
    common = Counter(words)
    many = len(words) >= 20
    marked = sum(n for w, n in common.items() if KINDS[w[-1]] in (7, 8, 12)) / len(words)
    shares = (  # share, bad from, good up to
        (count[[8, 10, 12, 13]].sum() / len(raw), 0.06, 0.02),
        (count[1] / letters, 0.5, 0.15),
        (1 - len(common) / len(words) if many else None, 0.85, 0.6),
        (max(common.values()) / len(words) if many else None, 0.25, 0.12),
        (marked, 0.3, 0.05),
        (sum(map(eq, words, words[1:])) / len(words) if many else None, 0.15, 0.03),
    )
    votes = sum((0 if s is None else 1 if s >= bad else 2 if s <= good else 0) * 3**i for i, (s, bad, good) in enumerate(shares))
    triples = (kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]) if len(kinds) > 2 else kinds
    features[:BUCKETS] = np.sqrt(np.bincount(triples * 40503 % 65521 % BUCKETS, minlength=BUCKETS) / max(1, len(triples)))
    plain = set(raw.lower().translate(None, MARKS).split())
    if plain:
        hashed = np.fromiter(map(zlib.crc32, plain), np.int64, len(plain))
        features[BUCKETS:] = WORD_WEIGHT * np.sqrt(np.bincount(hashed % WORD_BUCKETS, minlength=WORD_BUCKETS) / len(plain))
    for i, (s, _, _) in enumerate(shares):  # the shares themselves, in steps of a tenth
        if s is not None:
            features[(i * 16 + min(15, int(s * 10)) + 1) * 52711 % 65521 % BUCKETS] += 0.5
    return votes, features


def reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, float]:
    """Expectation-maximisation over vote patterns (rows of 0 no opinion, 1 bad, 2 good) and how often each occurs.

    Returns each rule's chances [of a good document, of a bad one] to vote 1 or 2 if it votes, and the
    share of good documents. Rules start as right in four of five cases. Bad documents differ in what is
    wrong with them, so without ``FALSE_ALARMS`` the rarer kinds would pass as noise of the good ones.
    """
    chance = np.tile(np.array([[1, 0.2, 0.8], [1, 0.8, 0.2]]), (patterns.shape[1], 1, 1))
    good = 0.8
    for _ in range(rounds):
        p = posterior(patterns, chance, good)
        weight = np.stack([p * counts, (1 - p) * counts])
        good = float(np.clip(weight[0].sum() / counts.sum(), 0.01, 0.99))
        bad, fine = (np.einsum("pr,cp->rc", patterns == v, weight) + 1 for v in (1, 2))
        chance[:, :, 1] = bad / (bad + fine)
        chance[:, 0, 1] = np.minimum(chance[:, 0, 1], FALSE_ALARMS)
        chance[:, :, 2] = 1 - chance[:, :, 1]
    return chance, good


def posterior(patterns: np.ndarray, chance: np.ndarray, good: float) -> np.ndarray:
    """Probability that a document with each vote pattern is good."""
    rules = np.arange(patterns.shape[1])
    logs = np.log(chance)
    gap = (logs[rules, 0, patterns] - logs[rules, 1, patterns]).sum(1) + np.log(good / (1 - good))
    return 1 / (1 + np.exp(-np.clip(gap, -50, 50)))


def fit_scorer(features: np.ndarray, target: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for probabilities as labels, the constant last; both classes weigh alike."""
    x = np.column_stack([features, np.ones(len(features), np.float32)])
    weight = np.where(target >= 0.5, 0.5 / max(1, (target >= 0.5).sum()), 0.5 / max(1, (target < 0.5).sum()))
    w = speed = np.zeros(x.shape[1])
    rate = 4 / max(1e-9, float(weight @ np.einsum("ij,ij->i", x, x)))
    for _ in range(steps):
        ahead = w + 0.9 * speed
        p = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32), -50, 50)))  # of the type of x, which would be copied otherwise
        speed = 0.9 * speed - rate * (((p - target) * weight).astype(np.float32) @ x + penalty * ahead)
        w = w + speed
    return w


def score_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``docs`` with ``quality``, the probability that the whole text is good, and ``good``, whether it is 0.5 or more.

    Votes are counted over all documents. The scorer is fitted on about ``train_rows`` of them, chosen by a
    hash of their id and text; that bounds what the driver gathers. Null and blank texts are bad and score 0.
    If all documents look alike to the rules, all with text get the same score. Columns of ``docs``
    named quality or good are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    share = min(1.0, train_rows / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64(id, text), F.lit(1 << 30)) < int(share * (1 << 30))

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [measures(t) for t in f["text"]]
            yield pd.DataFrame({"votes": [v for v, _ in found], "features": [x.astype(np.float16).tobytes() if d else None for d, (_, x) in zip(f["drawn"], found)]})

    votes = stored(docs.select(F.col(text).cast("string").alias("text"), drawn.alias("drawn")).mapInPandas(vote, "votes int, features binary"), "votes")
    counts = votes.groupBy("votes").count().toPandas()  # at most 3 to the number of rules
    weights = np.zeros(WIDTH + 1)
    if len(counts):
        digits = lambda v: np.asarray(v)[:, None] // 3 ** np.arange(len(RULES)) % 3
        chance, good = reliability(digits(counts["votes"]), counts["count"].to_numpy(float))
        sample = votes.where("features is not null").toPandas()
        if len(sample):
            features = np.frombuffer(b"".join(sample["features"]), np.float16).reshape(-1, WIDTH).astype(np.float32)
            weights = fit_scorer(features, posterior(digits(sample["votes"]), chance, good))
    fitted = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        w = fitted.value
        return pd.Series([1 / (1 + np.exp(-np.clip(measures(t)[1] @ w[:-1] + w[-1], -50, 50))) if t and t.strip() else 0.0 for t in texts], dtype=float)

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("quality", "good")]
    return docs.select(*kept, quality(F.col(text).cast("string")).alias("quality")).withColumn("good", F.col("quality") >= 0.5)


def keep_good(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``score_quality`` calls good, with their own columns only."""
    mark = unused_name(docs, "row_text")
    scored = score_quality(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id).alias("id"), F.col(text).alias(mark)), "id", mark)
    return scored.where("good").select("row.*")
