"""Ranked search against scores worked out document by document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from emberflow.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, k):
    counted = [(doc_id, c, sum(c.values())) for doc_id, c in ((d, terms(t)) for d, t in docs) if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    held, out = Counter(t for _, c, _ in counted for t in c), []
    for item_id, text in items:
        scores = []
        for doc_id, counts, n in counted:
            middle = 25 + 75 * n * n_docs // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 8 * middle))
                for t, times in terms(text).items() if counts[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, *_, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "日本", "ÀB", "x_y", "a-b"]
    made = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(65)], k=rng.randint(1, 80))) for _ in range(700)]
    docs = [*enumerate(made), (900, made[0]), (901, made[0]), (902, None), (903, ""), (904, "?!"), (None, made[1]), (2**60 + 1, "W1 " * 9000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)] + [(50, None), (51, "unheard"), (52, "w1 W1 w2")]
    return docs, items


@pytest.mark.parametrize("most_terms", [1 << 14, 40])  # one block of queries, or several
def test_ranking_equals_scoring_every_document(spark, texts, monkeypatch, most_terms):
    monkeypatch.setattr(lexical_search, "MOST_TERMS", most_terms)
    monkeypatch.setattr(lexical_search, "BUCKET", 64)
    docs, items = texts
    tables = [
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"),
    ]
    got = lexical_search.rank_documents(*tables, k=10).collect()
    assert sorted(map(tuple, got)) == ranked(docs, items, 10)


def test_without_items_or_documents(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
