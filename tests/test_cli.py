"""The command-line runner lists the jobs and writes a job's result."""

import os
import subprocess
import sys

from aviary.__main__ import jobs


def test_run_writes_parquet(spark, sf001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "facets"
    env = dict(os.environ, PYTHONPATH=root)
    subprocess.run([sys.executable, "-m", "aviary", "facet_counts", sf001, str(out), "--master", "local[2]"],
                   check=True, env=env, cwd=str(tmp_path), capture_output=True, timeout=600)
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(str(out)).select("facet", "value").distinct().count()
