"""Exact copies against a plain grouping of the same texts."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from demandcast.llm import exact_dedup


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {(doc_id, min(found)[1], len(found), doc_id == min(found)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, found in groups.items() for _, doc_id in found}


def rows_with_copies():
    """Texts made up for the test: copies that differ in white space, a very common one, odd and long ones."""
    random = np.random.default_rng(1)
    texts = [f"text {n}" for n in range(300)] + [" text\t7 ", "text7", "text 7", None, "", " \n", "É\x0b!", "É!", "x y" * 60_000,
                                                 "xy" * 60_000] + ["the same everywhere"] * 400
    return [(int(i), t) for i, t in zip(random.permutation(5000), texts)]


@pytest.mark.parametrize("slice_rows", [exact_dedup.SLICE_ROWS, 100])
def test_groups_equal_a_plain_grouping(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(exact_dedup, "SLICE_ROWS", slice_rows)
    rows = rows_with_copies()
    found = exact_dedup.group_exact_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_groups(rows))


def test_few_single_texts_are_taken_for_repeated(spark):
    hashes = spark.range(60_000).selectExpr("xxhash64(if(id < 1000, 0, id)) as hash")
    again = hashes.where(exact_dedup.possibly_repeated(hashes, 60_000)).groupBy("hash").count().collect()
    counts = sorted((r["count"] for r in again), reverse=True)
    assert counts[0] == 1000 and len(counts) - 1 < 0.02 * 59_000


def test_one_row_of_each_group_stays_with_all_columns(spark):
    # Made-up rows: a row delivered twice, rows without an id, and columns named as the marks are.
    rows = [(1, "a b", "x", True), (1, "a b", "x", True), (2, "a  b", "y", None), (None, "c", "z", False),
            (3, "c", "w", False), (None, "d", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string, kept boolean")
    stayed = exact_dedup.drop_exact_copies(spark, documents)
    assert stayed.columns == documents.columns
    assert sorted(map(tuple, stayed.collect()), key=str) == sorted([rows[2], rows[4], rows[5]], key=str)
    repeated = exact_dedup.group_exact_copies(spark, documents.limit(2)).collect()
    assert sorted(r["kept"] for r in repeated) == [False, True]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.group_exact_copies(spark, documents).count() == 0
    assert exact_dedup.drop_exact_copies(spark, documents).count() == 0
