"""Ranked search against scoring every document for every query. Texts are made up for the test."""

import math
import random
import re
from collections import Counter

import clinmorph.llm.lexical_search as lexical_search
from clinmorph.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(docs, items, results):
    counts = [(i, Counter(t.translate(LOWER) for t in TERM.findall(text or ""))) for i, text in docs]
    n_docs, all_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in {t.translate(LOWER) for t in TERM.findall(text or "")} if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:results], 1)}
    return out


def _case(seed, n_docs):
    rnd = random.Random(seed)
    topics = [[f"{t}{k}" for k in range(60)] for t in ("a", "É", "9", "Z")]
    say = lambda n: rnd.choice([" ", ", ", "-"]).join(rnd.choices(rnd.choice(topics), [1 / (k + 1) for k in range(60)], k=n))
    docs = [(i, say(rnd.randrange(1, 80))) for i in range(n_docs)] + [(-1, None), (-2, ""), (-3, "?!"), (-4, say(60_000))]
    docs += [(n_docs + i, docs[7][1]) for i in range(30)]
    items = [(i, say(rnd.randrange(1, 30))) for i in range(70)] + [(90, None), (91, "..."), (92, "nowhere"), (93, docs[7][1])]
    return docs, items


def _check(spark, docs, items, results):
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", lexical_search.F.lit("x")).repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), results)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(docs, items, results)


def test_results_equal_brute_force(spark):
    _check(spark, *_case(3, 900), 5)


def test_blocks_of_queries_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 150)
    docs, items = _case(4, 200)
    _check(spark, docs + [(None, docs[3][1])], items + [items[2]], 50)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text")], "doc_id long, text string"), spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []
    assert search_documents(docs, items).first().asDict().keys() == {"item_id", "rank", "doc_id", "score"}
