"""The corpus pipeline and each of its stages on small tables with odd rows."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

WORDS = {"en": ["the", "house", "with", "water", "think", "there", "which", "when"],
         "de": ["das", "haus", "mit", "wasser", "denken", "dort", "welche", "schon"]}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, predicted string, rank int"


def tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented texts in two languages; every fifth holds a made-up word that stands for an insult."""
    random, rows, labels = np.random.default_rng(9), [], []
    for i in range(600):
        lang = "en" if i % 2 else "de"
        words = list(random.choice(WORDS[lang], 60)) + [f"{lang}{n}" for n in random.integers(0, 500, 20)]
        if i % 5 == 0:
            words[::6] = ["grobzak"] * len(words[::6])
        rows.append((i, " ".join(words), lang, ["a", "b", None][i % 3], len(words), "clash", 1))
        labels.append((i, 1, int(i % 5 == 0)))
    # Odd rows: a copy, a row delivered twice, no text, no letter, no language and no source.
    rows += [(700, rows[1][1], "en", "a", None, None, None), rows[3], (701, None, None, None, None, None, None),
             (702, "", "en", "a", 0, None, None), (703, "12 34 56", None, "b", 8, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    return tables(spark, folder, rows, labels), folder


def ids(documents):
    return Counter(r["doc_id"] for r in documents.select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    documents, folder = corpus
    kept = corpus_pipeline.drop_toxic(spark, documents, folder)
    assert kept.columns == documents.columns
    found = ids(kept)
    assert sum(i in found for i in range(0, 600, 5)) <= 6
    assert sum(i in found for i in range(600) if i % 5) >= 470
    assert found[3] == 2 and found[701] == found[702] == 1


def test_documents_in_no_language_go(spark, corpus):
    documents, folder = corpus
    kept = corpus_pipeline.keep_known_languages(spark, documents, folder)
    assert kept.columns == documents.columns
    found = ids(kept)
    assert not {701, 702, 703} & set(found) and len(found) >= 580 and found[3] == 2


def test_one_of_each_group_stays(spark, corpus):
    documents, folder = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, folder)
    assert kept.columns == documents.columns
    found = ids(kept)
    assert found[1] == found[3] == 1 and 700 not in found
    assert [i for i in (701, 702) if i in found] == [701]


def test_mix_repeats_whole_rows(spark, corpus):
    documents, folder = corpus
    mixed = corpus_pipeline.mix_sources(spark, documents, folder)
    assert mixed.columns == documents.columns
    found = ids(mixed)
    assert max(n for i, n in found.items() if i != 3) <= 2 and not {701, 702} & set(found)


def test_run_applies_all_stages(spark, corpus):
    documents, folder = corpus
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    found = ids(result)
    assert len(found) > 400 and not {700, 701, 702, 703} & set(found) and sum(i % 5 == 0 for i in found) <= 6


def test_empty_tables_stay_empty(spark, tmp_path):
    documents = tables(spark, str(tmp_path), [], [])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, str(tmp_path)).count() == 0, name
