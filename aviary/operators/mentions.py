"""Bird and park names in the texts of photos, all found in one reading of each text."""

from __future__ import annotations

from collections import Counter
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary.functions.text import percent_decode, plus_to_space
from aviary.operators.photos import LIST_CATEGORY, facet_pairs
from aviary.session import ship_package

FIELDS = ("title", "description", "tags")
TERM_LIMIT = 1_000_000  # terms that go to every executor


def normal_form(text: str) -> str:
    """Lower case, trimmed, and one space for every run of white space."""
    return " ".join(text.lower().split())


class TermFinder:
    """Finds all terms in a text at once, also those that overlap. Every process builds its automaton once."""

    def __init__(self, terms: list[str]):
        self.terms = terms

    def __getstate__(self) -> dict:
        return {"terms": self.terms}

    @cached_property
    def automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in self.terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def count(self, texts: list[str]) -> Counter:
        """How often each term stands in ``texts`` without a letter or digit right before or behind it."""
        found = Counter()
        inside = lambda text, i: 0 <= i < len(text) and (text[i].isalpha() or text[i].isdecimal())
        for text in map(normal_form, texts):
            for end, term in self.automaton.iter(text) if self.terms else ():
                if not inside(text, end - len(term)) and not inside(text, end + 1):
                    found[term] += 1
        return found


def class_terms(vocab_terms: DataFrame) -> dict[str, list[str]]:
    """The categories of each bird or park term in its normal form."""
    listed = vocab_terms.filter(F.col("list_name").isin(*LIST_CATEGORY)).select("list_name", "term").distinct().limit(TERM_LIMIT + 1).collect()
    if len(listed) > TERM_LIMIT:
        raise ValueError(f"more than {TERM_LIMIT} terms; search for them in parts")
    terms: dict[str, set] = {}
    for name, term in listed:
        if term and normal_form(term):
            terms.setdefault(normal_form(term), set()).add(LIST_CATEGORY[name])
    return {term: sorted(found) for term, found in sorted(terms.items())}


def mentions(catalog: DataFrame, terms: list[str]) -> Column:
    """(field, term, mentions) for each term in the title, description and tags of a catalogue row."""
    ship_package(catalog.sparkSession)
    finder = catalog.sparkSession.sparkContext.broadcast(TermFinder(terms))

    @F.pandas_udf("array<struct<field string, term string, mentions long>>")
    def found(title: pd.Series, description: pd.Series, tags: pd.Series) -> pd.Series:
        count = finder.value.count
        texts = lambda row: ([row[0] or ""], [row[1] or ""], [t or "" for t in row[2]] if row[2] is not None else [])
        return pd.Series([[(field, term, n) for field, some in zip(FIELDS, texts(row)) for term, n in count(some).items()]
                          for row in zip(title, description, tags)], dtype=object)

    return found(percent_decode(plus_to_space(F.col("title"))), percent_decode(plus_to_space(F.col("description"))), F.transform("tags", plus_to_space))


def name_mentions(catalog: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """(photo_id, field, category, term, mentions) for every bird and park name in a photo's texts.

    Names inside longer names count too; parts of words don't.
    """
    terms = class_terms(vocab_terms)
    found = catalog.select("photo_id", F.explode(mentions(catalog, list(terms))).alias("m")).select("photo_id", "m.*")
    categories = catalog.sparkSession.createDataFrame([(t, c) for t, some in terms.items() for c in some], "term string, category string")
    return found.join(F.broadcast(categories), "term").select("photo_id", "field", "category", "term", "mentions")


def facet_search_results(catalog: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """(term, facet, value, count): the facet counts of the photos that mention each bird or park name.

    A photo's names and facet values are in one row, so the catalogue is read once and nothing is
    joined; the counts are partly added up before they are shuffled.
    """
    terms = F.array_distinct(F.transform(mentions(catalog, list(class_terms(vocab_terms))), lambda m: m.term))
    found = catalog.select(terms.alias("terms"), facet_pairs().alias("pairs")).filter(F.size("terms") > 0)
    each = found.select(F.explode("terms").alias("term"), "pairs").select("term", F.explode("pairs").alias("p")).select("term", "p.*")
    return each.groupBy("term", "facet", "value").agg(F.count(F.lit(1)).alias("count"))
