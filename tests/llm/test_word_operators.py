"""Benchmark overlap, phrases and ranked search against brute force. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from aviary.llm import benchmark_overlap, collocations, jobs, ranked_search

LOWER = {i: i + 32 for i in range(65, 91)}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(4)
    some = ["Émile", "the", "of", "a", "ÄRGER", "x1", "stone", "river", "İt's", "bird"]
    items = [" ".join(r.choice(some) for _ in range(n)) for n in (12, 30, 11, 10, 9, 4, 1, 25, 14)] + [None, "", " -- ", "alpha beta gamma delta"]
    items += [items[0], items[1].upper()]
    docs = [None, "", " .\n", "the", *items[:9], "ſ".join(items[:3]), items[1] + ", " + items[1], "Alpha-beta_gamma\x00DELTA!", "of the " * 30_000]
    docs += [" ".join(r.choice(some) for _ in range(r.randint(0, 40))) + " | " + (i or "") for i in items]
    docs += [" ".join(items[1].split()[3:20]), "river " + " ".join(items[7].split()[:9]) + " bird", docs[5], docs[5]]
    return docs, items


@pytest.fixture(scope="module")
def item_table(spark, corpus):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(corpus[1])], "item_id long, text string, doc_id int")


def brute_overlap(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for i, item in enumerate(items):
        w = words(item)
        for s in range(max(1, len(w) - window + 1) if w else 0):
            part = w[s:s + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(i))
    return len(doc), hit, sorted(found)


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_overlap_matches_brute_force(texts, item_table, corpus, block, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "BLOCK", block)
    docs, items = corpus
    got = {r.doc_id: r for r in benchmark_overlap.find_items(texts(*docs), item_table).collect()}
    assert len(got) == len(docs)
    long = next(i for i, t in enumerate(docs) if t and len(t) > 100_000)
    assert got[long].n_words == 60_000 and not got[long].spans
    for i, text in enumerate(docs):
        if i != long:
            n, hit, found = brute_overlap(text, items)
            assert (got[i].n_words, {w for s in got[i].spans for w in range(s.start, s.end)}, got[i]["items"]) == (n, hit, found)


def test_overlap_of_odd_rows(spark, texts, item_table, corpus):
    docs = spark.createDataFrame([(None, corpus[1][0]), (1, corpus[1][0]), (1, "clean"), (1, corpus[1][0]), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in benchmark_overlap.find_items(docs, item_table.where("item_id = 0")).collect())
    n = len(words(corpus[1][0]))
    assert got == [(0, 0, 0), (0, n, 1), (1, 1, 0), (1, n, 1), (1, n, 1)]
    assert benchmark_overlap.drop_contaminated(docs, item_table.where("item_id = 2")).count() == 5
    assert benchmark_overlap.drop_contaminated(docs.where("text = 'clean' or doc_id is null"), item_table.where("item_id = 0")).collect() == [(1, "clean")]
    assert benchmark_overlap.find_items(texts("a b"), item_table.limit(0)).first().spans == []
    assert benchmark_overlap.find_items(texts("a b").limit(0), item_table).count() == 0


def brute_phrases(rows, longest, least, top):
    counts, total = Counter(), Counter()
    for text, lang in ((t, "und" if l is None else l) for t, l in rows):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for k in range(1, longest + 1):
                counts.update((lang, *w[i:i + k]) for i in range(len(w) - k + 1))
    often = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    covered = Counter()
    for (lang, *p), n in often.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                covered[lang, *p[i:i + k]] = max(covered[lang, *p[i:i + k]], n)
    rows = []
    for (lang, *p), a in often.items():
        n = total[lang]
        score, k = min((1000 * a * n // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k) for k in range(1, len(p)))
        if covered[lang, *p] < a:
            rows.append((lang, -score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]], n))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.mark.parametrize("chunk,least", [(2_000_000, 5), (50, 3)])
def test_collocations_match_brute_force(spark, chunk, least, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", chunk)
    r = random.Random(2)
    some = ["New York", "the", "of", "tea\tpot", "Straße", "a b c d e f", "|", "\x1f", "x.", "why?", "É", "no\nway"]
    rows = [(" ".join(r.choice(some) for _ in range(r.randint(0, 60))), r.choice(["en", "de", None, "und", ""])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("word " * 20_000, "fr"), ("only once", "it")]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "text string, lang string, n int")
    got = collocations.collocations(docs.repartition(3), least=least, top=40).collect()
    assert sorted(map(tuple, got)) == sorted(brute_phrases(rows, 5, least, 40))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_collocations_count_one_window_for_each_word(spark):
    """Rows follow the length of the text, not the number of frequent phrases, which grows faster."""
    text = "the cat sat on the mat. The dog sat "
    for copies in (10, 50):
        docs = spark.createDataFrame([("en", text * copies), ("de", None)], "lang string, text string")
        windows = collocations.word_windows(docs, 5, 20)
        assert windows.count() == 9 * copies
    often = {r.phrase for r in windows.collect()}
    assert {"the cat sat on the", "on the mat", "mat", "sat the cat sat on"} <= often


def brute_ranking(docs, items, k=10):
    found = [Counter(words(t)) for t in docs]
    size = [sum(c.values()) for c in found]
    total, length = sum(n > 0 for n in size), sum(size)
    out = set()
    for i, item in enumerate(items):
        scores = []
        for d, c in enumerate(found):
            score = 0
            for w in words(item):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(w in x for x in found) + 1)))
                m = 100 - 75 + 75 * size[d] * total // length
                score += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) if c[w] else 0
            if score:
                scores.append((-score, d))
        out |= {(i, n + 1, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("tile_words,tile_docs,impact,block", [(2048, 512, 10**6, 10**6), (3, 5, 10**6, 10**6), (2048, 7, 2**40, 200)])
def test_ranking_matches_brute_force(texts, item_table, corpus, tile_words, tile_docs, impact, block, monkeypatch):
    for name, value in (("TILE_WORDS", tile_words), ("TILE_DOCS", tile_docs), ("IMPACT", impact), ("BLOCK_CHARS", block)):
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = corpus
    got = ranked_search.rank_documents(texts(*docs).repartition(3), item_table).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == brute_ranking(docs, items)


def test_ranking_of_odd_tables(spark, texts, item_table):
    assert ranked_search.rank_documents(texts("a").limit(0), item_table).count() == 0
    assert ranked_search.rank_documents(texts("a"), item_table.limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "bird"), (3, "bird"), (3, "bird"), (1, "bird"), (2, "cat")], "doc_id long, text string")
    item = spark.createDataFrame([(None, "bird")], "item_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_search.rank_documents(docs, item).collect()] == [(None, 1, 1), (None, 2, 3), (None, 3, 3)]


def test_ties_keep_the_smallest_ids():
    best = ranked_search.Best(1, 2)
    for ids in ([9, 4, 7], [8, 1], [2, 3]):
        best.add(np.array(ids), np.full((len(ids), 1), 5))
    assert best.id.tolist() == [1, 2]


def test_jobs_over_odd_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").count()
    assert jobs.match_benchmark(spark, odd).count() == documents
    assert jobs.search_benchmark(spark, odd).count() > 0 and jobs.find_collocations(spark, odd).count() >= 0
