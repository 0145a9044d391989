"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from demandcast.llm import lexical_search
from demandcast.llm.lexical_search import best_documents, build_index, search

DOCUMENTS, ITEMS = "doc_id long, text string", "item_id long, text string"


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(documents, items, k=10):
    held = [(i, Counter(found)) for i, text in documents if (found := plain_terms(text))]
    total = sum(c.total() for _, c in held)
    seen_in = Counter(t for _, c in held for t in c)
    results = []
    for item, text in items:
        scores = []
        for doc_id, times in held:
            m = 10 + 90 * times.total() * len(held) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * seen_in[t] + 1)))
                                * (1_000_000_000 * times[t] // (1000 * times[t] + 8 * m))
                                for t in set(plain_terms(text)) if t in times), doc_id))
        results += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score]
    return results


@pytest.fixture(scope="module")
def collection():
    """Texts of words as common as in prose, made up for the test, with copies, odd and long ones."""
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{min(n, 3000)}" for n in random.zipf(1.3, random.integers(1, 200))) for _ in range(1200)]
    texts += texts[:40] + [None, "", " .,-", "W1 É-é w2_w3", "É  x", "w1 " * 50_000]
    ids = random.permutation(9999)[:len(texts)]
    items = [(n, texts[n * 7]) for n in range(60)] + [(100, "É"), (101, "nowhere"), (102, None), (103, "w1 W1 w2")]
    return [(int(i), t) for i, t in zip(ids, texts)], items


def test_search_equals_scoring_every_document(spark, collection):
    documents, items = collection
    index = build_index(spark, spark.createDataFrame(documents, DOCUMENTS).repartition(5))
    found = search(spark, index, spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(documents, items))


def test_items_searched_in_several_passes(spark, monkeypatch, collection):
    documents, items = collection
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 1000)
    index = build_index(spark, spark.createDataFrame(documents[:300], DOCUMENTS))
    found = search(spark, index, spark.createDataFrame(items, ITEMS), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(documents[:300], items, 3))


def test_pairs_spare_work_and_keep_results():
    random = np.random.default_rng(8)
    size, lists = 3000, {}
    for n, (share, least, most) in enumerate([(0.03, 2500, 3000)] + 4 * [(0.6, 1, 900)]):
        docs = np.flatnonzero(random.random(size) < share)
        lists[str(n)] = docs, random.integers(least, most, len(docs))
    # Terms 1 and 2 never occur together, nor do 3 and 4.
    for a, b in (("1", "2"), ("3", "4")):
        apart = ~np.isin(lists[b][0], lists[a][0])
        lists[b] = lists[b][0][apart], lists[b][1][apart]
    none = np.zeros(0, np.int32)
    pairs = {("1", "2"): (0, none), ("3", "4"): (0, none)}
    whole = np.zeros(size, np.int64)
    for docs, impacts in lists.values():
        whole[docs] += impacts
    best = sorted(range(size), key=lambda d: (-whole[d], d))[:10]
    work = []
    for known in ({}, pairs):
        docs, scores, touched = best_documents(list(lists), lists, known, np.arange(size), 10)
        assert docs.tolist() == best and scores.tolist() == whole[best].tolist()
        work.append(touched)
    assert 2 * work[1] < work[0]


def test_odd_rows(spark):
    # Made-up rows: a document delivered twice or without an id, an item in two rows, and columns of clashing names.
    documents = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a"), (1, "a b"), (3, "c")], DOCUMENTS) \
        .selectExpr("*", "'x' as term", "0 as score")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], ITEMS).selectExpr("*", "1 as rank", "1L as doc_id")
    found = search(spark, build_index(spark, documents), items).collect()
    assert sorted(((r["item_id"], r["rank"], r["doc_id"]) for r in found), key=str) == [(1, 1, 1), (1, 2, 2), (1, 3, 2), (None, 1, 3)]


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a")], ITEMS)
    assert search(spark, build_index(spark, none), items).count() == 0
    assert search(spark, build_index(spark, items.toDF("doc_id", "text")), items.limit(0)).count() == 0
