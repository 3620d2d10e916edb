"""Names in photo texts against a plain search for each term."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aviary.compare import diff_rows
from aviary.operators import mentions, photos
from aviary.plans import catalog_jobs
from aviary.sources.tables import read_table


def places(text, term):
    """Where ``term`` stands in ``text`` as whole words."""
    at, letter = text.find(term), lambda c: c.isalpha() or c.isdecimal()
    while at >= 0:
        if not (at and letter(text[at - 1])) and not letter(text[at + len(term):][:1]):
            yield at
        at = text.find(term, at + 1)


def test_terms_overlap_and_end_at_letters():
    finder = mentions.TermFinder(["bald eagle", "eagle", "eagle owl", "é", "owl"])
    assert finder.count(["Bald \u2003EAGLE owl, eagles eagle-owl", "caf\u00e9 \u00e9", "owl2 \u0436owl owl"]) == {
        "bald eagle": 1, "eagle": 2, "eagle owl": 1, "owl": 3, "\u00e9": 1}


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_mentions_match_plain_search(spark, data_root, part):
    base = os.path.join(data_root, part)
    terms = mentions.class_terms(read_table(spark, base, "vocab_terms"))
    catalog = catalog_jobs.load_catalog(spark, base)
    texts = catalog.select("photo_id", mentions.percent_decode(mentions.plus_to_space(F.col("title"))),
                           mentions.percent_decode(mentions.plus_to_space(F.col("description"))), F.transform("tags", mentions.plus_to_space)).collect()
    want = Counter()
    for photo, title, description, tags in texts:
        for field, some in (("title", [title]), ("description", [description]), ("tags", tags or [])):
            for text in (mentions.normal_form(t) for t in some if t):
                for term in terms:
                    if term in text:
                        for category in terms[term]:
                            want[photo, field, category, term] += len(list(places(text, term)))
    got = catalog_jobs.name_mentions(spark, base)
    assert want and {tuple(r) for r in got.collect()} == {(*k, n) for k, n in want.items() if n}

    faceted = catalog_jobs.facet_search_results(spark, base)
    some = got.groupBy("term").count().orderBy(F.desc("count"), "term").first().term
    of_term = photos.facet_counts(catalog.join(got.filter(F.col("term") == some).select("photo_id").distinct(), "photo_id"))
    assert diff_rows(faceted.filter(F.col("term") == some).drop("term").collect(), of_term.collect()) is None
