"""Partitioning helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aviary.session import scratch_path


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small input over at least ``min_partitions`` (default: the cluster's
    default parallelism) before CPU-heavy per-row work such as image kernels.

    An input that already has that many partitions is returned unchanged, so on a
    large table no shuffle is added; a small table read as one split gets a
    round-robin repartition so every core takes a share. A stream is left as it arrives.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)


def global_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order`` (which must
    be unique), without gathering rows into one task.

    Rows are range-partitioned once and stored with the number of their range. A row's position
    is its rank within its range after the rows of all earlier ranges; both are read from
    that stored number, so a repeated shuffle cannot change them. The ranges' sizes, one row
    per partition, are broadcast.
    """
    bucket, before = "_bucket", "_before"
    path = scratch_path(df.sparkSession, f"positions-{uuid.uuid4().hex}")
    df.repartitionByRange(*order).withColumn(bucket, F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    earlier = sizes.select(bucket, (F.sum("_n").over(Window.orderBy(bucket)) - F.col("_n")).alias(before))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    out = rows.withColumn(name, rank).join(F.broadcast(earlier), bucket)
    return out.withColumn(name, (F.col(name) + F.col(before)).cast("bigint")).drop(bucket, before)
