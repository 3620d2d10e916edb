"""From raw documents to packed training windows, one stage after the other.

Each stage takes (spark, docs, folder of input tables) and returns what it keeps with the
columns of ``documents``; the last one returns token windows. ``run`` writes every
stage's result to the shared checkpoint folder before the next one reads it, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.llm import jobs, mixing, packing, quality, secret_scan, simhash
from aviary.llm.storage import stored, unused_name
from aviary.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other random strings in the texts."""
    masked = secret_scan.mask_secrets(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until the sources have their shares of the mix."""
    size = unused_name(docs, "size")
    mixed = mixing.mix(docs.withColumn(size, mixing.word_count(F.col("text"))), "doc_id", "source", size, [3, 1, 2])
    copies = mixed.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row"))
    return copies.select("row.*").drop(size)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
