"""Jobs over the ``documents``, ``pages`` and ``embeddings`` tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aviary.llm import benchmark_overlap, collocations, language, main_text, mixing, packing, passages, quality, ranked_search, secret_scan, simhash, vectors
from aviary.llm.storage import stored
from aviary.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy class of every document: three-word shingles, three differing bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets in every document; spans read kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all embeddings at a cosine of 0.9, with each vector's number of links."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return vectors.top_products(read_table(spark, folder, "embeddings"), lambda id: id % 100 == 0)


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length."""
    texts = main_text.extract_main_texts(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    return quality.score_quality(read_table(spark, folder, "documents")).select("doc_id", "quality", "good")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to source weights 3, 1, 2 at one and a half times the corpus; words taken of each."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "documents")
    mixed = mixing.mix(sized, "doc_id", "source", "size", [3, 1, 2])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and web page; one of doc_id and page_id is null in each row."""
    docs, pages = read_table(spark, folder, "documents"), read_table(spark, folder, "pages")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z-]+)", 1)
    read = main_text.extract_main_texts(pages.select("page_id", declared.alias("declared"), F.try_parse_url(F.col("url"), F.lit("HOST")).alias("host"), "html"))
    none = F.lit(None).cast("long")
    texts = docs.select(F.struct("doc_id", none.alias("page_id")).alias("key"), "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))
    texts = texts.unionByName(read.select(F.struct(none.alias("doc_id"), "page_id").alias("key"), "text", "declared", "host"))
    return language.identify(texts, language.fit_languages(docs)).select("key.*", "language", "confidence")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 200 bytes that occurs twice; per document what went and a digest of what stays."""
    left = passages.remove_repeated(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda sum, s: sum + s.end - s.start)
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def match_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose wording occurs in documents: ten words in a row, or a whole shorter item."""
    found = benchmark_overlap.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda sum, s: sum + s.end - s.start)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest, (hit > 0).alias("contaminated"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
