"""Near-duplicates, components, URL aliases and source mixing against plain versions."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from demandcast.llm import mixing, simhash, url_filter
from demandcast.llm.components import connected_components


def roots(nodes, links):
    """The smallest node that each node reaches."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c d", "É É é x  Ab\tcD e f\n g", "same same same same same same", "x " * 5000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_components_of_chains_rings_and_stars(spark):
    random = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(60)] + [(100 + i, 100 + (i + 1) % 7) for i in range(7)] + [(500, i) for i in range(501, 540)]
    links += [tuple(map(int, pair)) for pair in random.integers(1000, 1200, (90, 2))]
    links += [(5, 5), (7, 8), (8, 7)]
    table = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(table).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == roots(linked, [(a, b) for a, b in links if a != b])
    assert connected_components(table.limit(0)).count() == 0


@pytest.mark.parametrize("near, flips", [(400, 2), (400, 5), (60, 9)])
def test_links_in_one_bucket_lose_no_group(near, flips):
    random = np.random.default_rng(near + flips)
    bits = random.integers(0, 2**64, 4, dtype=np.uint64)[random.integers(0, 4, near)]
    for _ in range(flips):
        bits = bits ^ (np.uint64(1) << random.integers(0, 64, near).astype(np.uint64))
    bits = np.unique(np.concatenate([bits, random.integers(0, 2**64, 50, dtype=np.uint64)]))
    near_pairs = np.argwhere(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= 4, 1))
    wanted = roots(bits.view(np.int64).tolist(), bits.view(np.int64)[near_pairs].tolist())
    found = simhash.links_in_buckets(np.zeros(len(bits), np.int64), bits)
    assert all(int(np.bitwise_count(a ^ b)) <= 4 for a, b in found.view(np.uint64))
    assert roots(bits.view(np.int64).tolist(), found.tolist()) == wanted


@pytest.mark.parametrize("bucket_rows", [20_000, 7])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    random = np.random.default_rng(4)
    # Invented texts: six originals, each with copies that change a few words, and odd rows.
    texts = []
    for _ in range(6):
        words = [f"w{n}" for n in random.integers(0, 5000, 300)]
        for _ in range(15):
            copy = list(words)
            for at in random.integers(0, 300, random.integers(0, 6)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "short", "Short", "short"]
    ids = [int(i) for i in random.permutation(1000)[:len(texts)]]
    rows = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(ids))), "doc_id long, text string, bits string").repartition(3)
    found = {r["doc_id"]: r["component_id"] for r in simhash.group_near_duplicates(spark, rows).collect()}
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    wanted = roots(ids, [(a, b) for a in ids for b in ids if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert found == wanted
    kept = simhash.keep_one_per_group(spark, rows)
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(wanted.values()))


def test_one_of_several_equal_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, None), (None, None), (2, "A b c")], "doc_id long, text string")
    assert sorted(simhash.keep_one_per_group(spark, rows).collect(), key=str) == sorted([(1, "a b c"), (None, None)], key=str)
    assert simhash.keep_one_per_group(spark, rows.limit(0)).count() == 0


def test_urls_split_and_match_the_longest_rule(spark):
    urls = {"HTTP://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
            "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "https://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
            "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
            "https://x.com": ("x.com", "", None, "allow"),
            "https://x.com?u=http://y.org/": ("x.com", "", None, "allow"),
            "x.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = [tuple(r)[1:] for r in url_filter.judge(pages).orderBy("page_id").collect()]
    assert found == list(urls.values())


def test_aliases_take_over_blocks_unless_one_is_allowed(spark):
    def canonical(url):
        return f'<html><head><LINK href="{url}" rel=canonical></head></html>'
    pages = spark.createDataFrame([
        (0, "http://a.net/1", canonical("http://b.net/2")),
        (1, "http://b.net/2", '<meta http-equiv="refresh" content="0; url=http://example.org/es/3">'),
        (2, "http://c.net/1", canonical("/2")),
        (3, "http://c.net/2#top", canonical("//good.org/x")),
        (4, "http://d.net/1", canonical("http://c.net/1")),
        (5, "http://good.org/x", canonical("http://x.com/de/")),
        (6, "http://e.net/a/b", canonical("c")),
        (7, "http://e.net/a/c", None),
        (8, "http://f.net/", '<a href="http://x.com/de/">no alias</a>'),
    ], "page_id long, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages).collect()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}
    followed = spark.createDataFrame([("http://e.net/a/b", "http://x.com/de/1")], "a string, b string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages, redirects=followed).collect()}
    assert found[6] == found[7] == "block"


def test_budgets_share_what_full_sources_leave():
    found = mixing.budgets({"b": 100, None: 50, "a": 10, "c": 1000})
    assert found["a"] == 20
    assert sum(found.values()) == pytest.approx(1.5 * 1160)
    # b weighs 2, c 1 and NULL 5 again; NULL and b stop at twice their size.
    assert found["b"] == 200 and found[None] == 100 and found["c"] == pytest.approx(1420)
    assert mixing.budgets({}) == {} and mixing.budgets({"a": 0}) == {"a": 0}


def test_fill_reaches_the_budget():
    random = np.random.default_rng(5)
    for _ in range(30):
        lengths = np.unique(random.integers(0, 3000, 40))
        counts = random.integers(1, 60, len(lengths))
        budget = int(random.integers(0, lengths @ counts))
        taken = mixing.fill(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert 0 <= budget - lengths @ taken <= 5
    assert mixing.fill(np.array([50]), np.array([1]), 49).tolist() == [0]


def test_fill_finds_the_best_sum():
    random = np.random.default_rng(7)
    for longest in [20_000] * 60 + [300] * 20:
        lengths = np.unique(random.integers(1, longest, random.integers(1, 9)))
        counts = random.integers(1, 5, len(lengths))
        budget = int(random.integers(0, lengths @ counts + 1))
        reached = 1
        for length in np.repeat(lengths, counts):
            reached |= reached << int(length)
        best = (reached & ((1 << (budget + 1)) - 1)).bit_length() - 1
        taken = mixing.fill(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and lengths @ taken == best


def test_fill_of_a_large_budget_with_few_documents_of_each_length():
    lengths = np.random.default_rng(8).permutation(np.arange(1, 20_000, 7))
    for budget in (9_000_001, 20_000_003):
        assert lengths @ mixing.fill(lengths, np.ones(len(lengths), int), budget) == budget


def test_mix_takes_each_source_s_target(spark):
    random = np.random.default_rng(6)
    # Invented rows: a hot source of many equal texts, a source named like a column, NULL and empty texts, repeated rows.
    rows = [(i, "w " * 30, "hot") for i in range(800)]
    rows += [(1000 + i, "w " * int(random.integers(0, 90)), str(random.choice(["a", "source", "z"]))) for i in range(900)]
    rows += [(3000 + i, "w " * (i % 40), None) for i in range(200)] + [(5000, None, "a"), (5001, "", "a"), (5002, "a b", "a"), (5002, "a b", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    sizes = mixing.store_sizes(spark, table)
    found = mixing.mix(sizes, sizes).toPandas()
    assert len(found) == len(rows)
    assert found[mixing.COPIES].between(0, 2).all()
    found["taken"] = found[mixing.COPIES] * found[mixing.SIZE]
    for _, part in found.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part[mixing.TARGET].iloc[0]) <= 30
    again = mixing.mix(sizes.repartition(7), sizes).toPandas()
    assert sorted(zip(found["doc_id"], found["taken"])) == sorted(zip(again["doc_id"], again[mixing.COPIES] * again[mixing.SIZE]))
    repeated = mixing.repeat_documents(spark, table)
    assert repeated.columns == table.columns
    assert repeated.count() == found.loc[found[mixing.SIZE] > 0, mixing.COPIES].sum()
    assert mixing.repeat_documents(spark, table.limit(0)).count() == 0
