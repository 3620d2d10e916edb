"""Files survive the way into archives and back, also beside a damaged one. The bytes are made up for the tests."""

import glob

from pyspark.sql import functions as F

from aviary.plans import picture_jobs
from aviary.sources.tables import read_table


def test_archives_give_every_file_back(spark, sf001):
    files = read_table(spark, sf001, "image_files")
    want = {(r.path, r.length, r.md5) for r in files.select("path", F.length("content").cast("long").alias("length"), F.md5("content").alias("md5")).collect()}
    got = picture_jobs.pack_image_archives(spark, sf001).collect()
    assert {(r.path, r.length, r.md5) for r in got} == want and len(got) == len(want)
    assert all(r.error is None and r.archive.split("/")[0] == r["class"] == r.path.split("/")[-2] for r in got)
