"""Searches by the text index give what a plain search of all photos gives."""

import pytest
from pyspark.sql import functions as F

from aviary.operators import text_index
from aviary.operators.photos import search_photos
from aviary.plans import catalog_jobs
from aviary.session import new_scratch_path

# Texts made up for the test: odd characters, line ends, overlaps, nulls and copies.
PHOTOS = [(1, "Grey+Heron", None, "heron,lake"), (2, None, "the 🦅🦅 eagle\nlanded", None), (3, "banana", "ana", ""), (4, None, None, None),
          (5, "ÉGRET", "her on", "ron"), (5, "ÉGRET", "her on", "ron"), (6, "ab", "", "a.c")]


@pytest.fixture(scope="module")
def catalog(spark):
    columns = "photo_id long, title string, description string, user_tags string"
    return spark.createDataFrame(PHOTOS, columns).withColumns({"user_id": F.lit("u"), "date_uploaded": F.timestamp_seconds(F.lit(0))})


def test_indexed_search_equals_a_plain_one(spark, catalog):
    path = new_scratch_path(spark, "triples")
    text_index.write_text_index(catalog, path)
    index = text_index.read_text_index(spark, path)
    for text in ("heron", "HERON", "🦅 e", "🦅🦅 ", "eagle\nland", "anana", "ana", "égr", "a.c", "abc", "her on", "ab", "", "nothing"):
        got, want = (df.collect() for df in (text_index.search_texts(catalog, index, text), search_photos(catalog, text=text)))
        assert sorted(map(str, got)) == sorted(map(str, want)), text
    with pytest.raises(ValueError):
        text_index.candidates(index, "ab")


def test_a_search_reads_few_parts_of_the_index(spark, sf001, tmp_path):
    found = catalog_jobs.search_photo_texts(spark, sf001, "light", str(tmp_path))
    assert found.count() and set(found.collect()) == set(search_photos(catalog_jobs.load_catalog(spark, sf001), text="light").collect())
    index = text_index.read_text_index(spark, str(tmp_path / "triples"))
    files = text_index.candidates(index, "light")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part#" in files and "PushedFilters: [In(triple" in files, files


def test_an_empty_catalogue_has_no_hits(spark, catalog):
    path = new_scratch_path(spark, "triples")
    text_index.write_text_index(catalog.limit(0), path)
    assert text_index.search_texts(catalog.limit(0), text_index.read_text_index(spark, path), "heron").count() == 0
