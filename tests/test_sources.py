"""CSV and JSON readers: round trips of awkward text, rejected records, verbatim keys."""

import json
import os
import tempfile

import pytest
from demandcast.sources.dictionaries import read_json_dictionary


def test_json_dictionary_keys_stay_verbatim(spark):
    folder = tempfile.mkdtemp(prefix="json-test-")
    entries = {"Видео": "video", "видео": "video_lower", "a.b": "dotted", "": "blank"}
    with open(os.path.join(folder, "d.json"), "w", encoding="utf-8") as f:
        json.dump(entries, f, ensure_ascii=False)
    got = {r["key"]: r["value"] for r in read_json_dictionary(spark, folder, "d").collect()}
    assert got == entries


def test_ingest_splits_rejected_records(spark):
    from demandcast.plans.ingest import ingest, stored_table
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    os.makedirs(f"{folder}/requests")
    with open(f"{folder}/requests/part.csv", "w", encoding="utf-8") as f:
        f.write("ID,shop_id,item_id\n1,2,3\nnot-a-number,2,3\n2,5,6\n")
    report = ingest(spark, {"forecast_requests": f"{folder}/requests"}, f"{folder}/store").collect()
    assert [tuple(r) for r in report] == [("forecast_requests", 3, 2, 1)]
    assert sorted(tuple(r) for r in stored_table(spark, f"{folder}/store", "forecast_requests").collect()) \
        == [(1, 2, 3), (2, 5, 6)]
    with open(f"{folder}/requests/part.csv", "w", encoding="utf-8") as f:
        f.write("ID,shop_id,item_id\n7,8,9\n")
    rejected = spark.read.parquet(f"{folder}/store/rejected/forecast_requests")
    assert [r["_corrupt_record"] for r in rejected.collect()] == ["not-a-number,2,3"]
    ingest(spark, {"forecast_requests": f"{folder}/requests"}, f"{folder}/store")
    assert [tuple(r) for r in stored_table(spark, f"{folder}/store", "forecast_requests").collect()] == [(7, 8, 9)]
    # The folders themselves hold the new content alone.
    assert spark.read.parquet(f"{folder}/store/forecast_requests").count() == 1
    assert not [n for n in os.listdir(f"{folder}/store/rejected/forecast_requests") if n[0] not in "_."]


def plain_rows(spark, folder):
    """What anyone reads from the folder, without this library."""
    return sorted(tuple(r) for r in spark.read.csv(folder, header=True, inferSchema=True).collect())


def test_written_submission_can_be_counted(spark, sf001):
    import duckdb
    from demandcast.plans import features
    requests = duckdb.sql(f"SELECT COUNT(*) FROM '{sf001}/forecast_requests.parquet'").fetchall()[0][0]
    assert features.stub_forecast_submission(spark, sf001).count() == requests
