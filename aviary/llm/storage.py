"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from aviary.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    The returned frame has no lineage before the files, so later steps neither repeat
    the work nor depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened by underscores until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
