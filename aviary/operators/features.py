"""Keyed 64-bin histogram lines: parsing with a quarantine, class labels from the
directory, reproducible splits and samples, and per-class profiles.

Per-position statistics are computed as one aggregate with one buffer per
position (partial aggregation, no row explosion), then unpivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aviary.functions.partitioning import global_positions
from aviary.functions.paths import digest_split_value, parent_dir, row_digest

WIDTH = 64
CLASS_LABELS = {"bird": 1.0, "park": 0.0}


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_feature_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per input line: key, label, features (null when invalid) and reason.

    The line is split at its last comma; values are separated by runs of white
    space. Reasons, first that applies: no_comma, width, not_numeric.
    """
    line = F.col("line")
    has_comma = F.coalesce(F.instr(line, ",") > 0, F.lit(False))
    after = F.substring_index(line, ",", -1)
    key = _strip_ws(F.expr("substring(line, 1, length(line) - length(substring_index(line, ',', -1)) - 1)"))
    text = _strip_ws(after)
    vals = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"\s+"))
    nums = F.transform(vals, lambda v: F.when(v.rlike(NUMBER), v.try_cast("double")))
    label = F.coalesce(*[F.when(parent_dir(F.col("file_name")) == k, F.lit(v)) for k, v in CLASS_LABELS.items()])
    out = lines.select("file_name", "line_no", "line", F.when(has_comma, key).alias("key"), label.alias("label"),
                       vals.alias("_v"), nums.alias("_n"))
    out = out.withColumn("reason", F.when(~has_comma, F.lit("no_comma"))
                         .when(F.size("_v") != width, F.lit("width"))
                         .when(~F.forall("_n", _finite), F.lit("not_numeric")))
    return out.select("file_name", "line_no", "line", "key", "label",
                      F.when(F.col("reason").isNull(), F.col("_n")).alias("features"), "reason")


def labelled_histograms(lines: DataFrame) -> DataFrame:
    return parse_feature_lines(lines).drop("line")


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def feature_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def write_labelled(parsed: DataFrame, dataset_path: str, quarantine_path: str) -> None:
    """Write valid rows as the labelled dataset (partitioned by label) and rejects to the quarantine."""
    parsed = parsed.persist()
    try:
        valid_rows(parsed).drop("line", "reason").write.mode("errorifexists").partitionBy("label").parquet(dataset_path)
        feature_rejects(parsed).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        parsed.unpersist()


def with_split(rows: DataFrame, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Add split 'train'/'test' from md5(seed:key); independent of partitioning and order."""
    v = digest_split_value(seed, F.col("key"))
    return rows.withColumn("split", F.when(F.pmod(v, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test")))


def split_train_test(parsed: DataFrame, seed: int = 42, train_percent: int = 70) -> DataFrame:
    return with_split(valid_rows(parsed), seed, train_percent).select("file_name", "line_no", "key", "label", "split")


def position_stats(rows: DataFrame, group: str, stats: dict, width: int = WIDTH) -> DataFrame:
    """(group, pos, stat...) with one aggregate buffer per position and statistic."""
    aggs = []
    for name, fn in stats.items():
        aggs += [fn(F.get("features", i)).alias(f"{name}_{i}") for i in range(width)]
    g = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    arrays = [F.array(*[F.col(f"{name}_{i}") for i in range(width)]).alias(name) for name in stats]
    z = g.select(group, "rows", F.arrays_zip(*arrays).alias("z"))
    out = z.select(group, "rows", F.posexplode("z").alias("pos", "s"))
    return out.select(group, F.col("pos").cast("int").alias("pos"),
                      *[F.col(f"s.{name}").alias(name) for name in stats], "rows")


def feature_means(parsed: DataFrame) -> DataFrame:
    return position_stats(valid_rows(parsed), "label", {"mean": F.avg}).select("label", "pos", "mean", "rows")


def feature_maxima(parsed: DataFrame) -> DataFrame:
    return position_stats(valid_rows(parsed), "label", {"max": F.max}).select("label", "pos", "max")


def sample_per_class(parsed: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """The first n rows of each label by md5(seed:file_name:line_no).

    ``row_number() <= n`` lets Catalyst insert a per-partition group limit before
    the shuffle, so each label moves at most n rows per partition.
    """
    rows = valid_rows(parsed).withColumn("h", row_digest(seed, F.col("file_name"), F.col("line_no")))
    w = Window.partitionBy("label").orderBy("h", "file_name", "line_no")
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("label", "rank", "file_name", "line_no", "key", "features")


def compare_sample_profiles(parsed: DataFrame, small: int = 50, large: int = 1000, seed: int = 42) -> DataFrame:
    """Per position: class means at two sample sizes and the bird maximum at the larger one."""
    big = sample_per_class(parsed, large, seed)
    tagged = big.select("label", "rank", "features")
    aggs = []
    for i in range(WIDTH):
        x = F.get("features", i)
        aggs += [
            F.avg(F.when((F.col("label") == 1.0) & (F.col("rank") <= small), x)).alias(f"b50_{i}"),
            F.avg(F.when((F.col("label") == 0.0) & (F.col("rank") <= small), x)).alias(f"p50_{i}"),
            F.avg(F.when(F.col("label") == 1.0, x)).alias(f"b1k_{i}"),
            F.avg(F.when(F.col("label") == 0.0, x)).alias(f"p1k_{i}"),
            F.max(F.when(F.col("label") == 1.0, x)).alias(f"mb_{i}"),
        ]
    g = tagged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"b50_{i}").alias("bird_50"), F.col(f"p50_{i}").alias("park_50"),
                              F.col(f"b1k_{i}").alias(f"bird_{large}"), F.col(f"p1k_{i}").alias(f"park_{large}"),
                              F.col(f"mb_{i}").alias(f"max_bird_{large}")) for i in range(WIDTH)])
    return g.select(F.inline(rows))


def class_balance(split_rows: DataFrame) -> DataFrame:
    """Rows, positives and positive share for train, test and all."""
    g = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col("label") == 1.0).alias("positives"))
    total = g.agg(F.lit("all").alias("split"), F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    spark = split_rows.sparkSession
    names = spark.createDataFrame([("train",), ("test",), ("all",)], "split string")
    both = g.unionByName(total)
    out = names.join(both, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"))
    return out.withColumn("share", F.try_divide(F.col("positives").cast("double"), F.col("rows")))


def shuffle_split(parsed: DataFrame, n_train: int = 800, seed: int = 42) -> DataFrame:
    """Seeded shuffle: rows ordered by md5(seed:file_name:line_no); the first n_train train.

    Positions come from a range-partitioned global sort (each partition sorts
    its own key range) plus per-partition offsets, not from a single-task window.
    """
    rows = valid_rows(parsed).withColumn("h", row_digest(seed, F.col("file_name"), F.col("line_no")))
    out = global_positions(rows.select("h", "file_name", "line_no"), ["h", "file_name", "line_no"])
    pos = F.col("position")
    return out.select("file_name", "line_no", pos.alias("position"),
                      F.when(pos <= n_train, F.lit("train")).otherwise(F.lit("test")).alias("split"))
