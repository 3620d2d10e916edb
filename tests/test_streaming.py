"""Rows that a stream writes once, and keys that it remembers."""

import pytest

from aviary.operators.models import newest_model
from aviary.session import new_scratch_path
from aviary.sources.writers import write_epoch


def test_a_repeated_batch_changes_nothing(spark):
    path = new_scratch_path(spark, "epochs")
    write_epoch(spark.range(3), path, 0)
    write_epoch(spark.range(5), path, 0)
    write_epoch(spark.range(3, 4), path, 1)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(0, 0), (1, 0), (2, 0), (3, 1)]
