"""Classifiers, language models, quality rules and neighbour search: held-out accuracy and plain versions."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandcast.llm import language_id, nearest, quality_rules, quality_votes, toxicity
from demandcast.llm.text import labelled_texts, table

ODD_TEXTS = [None, "", " \n", "…", "a", "ß", "x" * 50_000, "12 34", "word " * 3000]


def scored(spark, column, texts=ODD_TEXTS):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    return [r for r in rows.select("doc_id", column.alias("r")).select("doc_id", "r.*").orderBy("doc_id").collect()]


def invented(words, random, n=400, size=60):
    return [" ".join(random.choice(words, size)) for _ in range(n)]


@pytest.fixture(scope="module")
def random():
    return np.random.default_rng(12)


@pytest.fixture(scope="module")
def plain_words(random):
    parts = ["ba", "lo", "ti", "ren", "sum", "ke", "do", "fi", "gra", "ul"]
    return ["".join(random.choice(parts, random.integers(1, 5))) for _ in range(2000)]


def test_toxicity_finds_misspellings_never_seen(spark, random, plain_words):
    # Made-up insults: one stem with many endings, of which some are never seen in training.
    def text(toxic, endings):
        words = list(random.choice(plain_words, 80))
        for at in random.integers(0, 80, 2) if toxic else []:
            words[at] = "zwaxor" + random.choice(endings)
        return " ".join(words)
    model = toxicity.fit([(text(i % 2, ["a", "en", "ish"]), i % 2) for i in range(400)])
    fresh = [text(i % 2, ["oo", "ul", "ak"]) for i in range(100)]
    found = np.array([r["predicted"] for r in scored(spark, toxicity.toxicity(spark, model, F.col("text")), fresh)])
    assert found[1::2].mean() > 0.9 and found[::2].mean() < 0.05
    odd = scored(spark, toxicity.toxicity(spark, model, F.col("text")))
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert odd[0]["score"] == odd[1]["score"] == odd[2]["score"] and odd[0]["predicted"] == 0


def test_long_clean_texts_are_not_taken_for_toxic(spark, random, plain_words):
    # Made-up insults, and a rare harmless word that looks a little like them: hardly a short text holds it, most long ones do.
    def text(toxic, size):
        words = random.choice(plain_words, size).astype(object)
        words[random.random(size) < 0.001] = "zwaxel"
        if toxic:
            words[random.integers(0, size, 2)] = "zwaxor" + random.choice(["a", "en", "ish"])
        return " ".join(words)
    rows = [(i, text(i % 2, 40), i % 2, False) for i in range(1000)]
    rows += [(i, text(i % 4 == 0, 4000), int(i % 4 == 0), True) for i in range(1000, 1600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, long boolean").repartition(8).cache()
    assert documents.where("long").agg(F.min(F.length("text"))).first()[0] > 10_000
    model = toxicity.fit_on_labels(documents, documents.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    found = documents.where("doc_id % 3 = 0").select("toxic", "long", toxicity.toxicity(spark, model, F.col("text"))["predicted"].alias("p")).toPandas()
    share = found.groupby(["long", "toxic"])["p"].mean()
    assert share[True, 0] < 0.05 and share[False, 0] < 0.05
    assert share[True, 1] > 0.9 and share[False, 1] > 0.9


@pytest.mark.parametrize("examples", [[], [("a b", 0)], [("a b", 1), ("c", 1)], [("", 0), ("a", 1)], [("a", 0), ("a", 1)]])
def test_toxicity_without_much_to_learn_from(examples):
    model = toxicity.fit(examples)
    assert np.isfinite(toxicity.text_logits(model, ["", "a b", "c"])).all()


def test_empty_tables_have_no_scores(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string, lang string, source string, score string", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for scores in (quality_votes.score_documents, toxicity.score_documents, language_id.label_documents):
        assert scores(spark, str(tmp_path)).count() == 0


def test_quality_votes_tell_bad_texts(spark, random, plain_words):
    good = [t.capitalize() + "." for t in invented(plain_words, random)]
    bad = [re.sub(" ", "*** ", t) if i % 2 else t.upper() + "!!" for i, t in enumerate(invented(plain_words, random))]
    model = quality_votes.fit([(t, 1) for t in good[:300]] + [(t, 0) for t in bad[:300]], prior=0.8)
    found = [r["predicted"] for r in scored(spark, quality_votes.quality(spark, model, F.col("text")), good[300:] + bad[300:])]
    assert np.mean(found[:100]) > 0.95 and np.mean(found[100:]) < 0.05
    assert all(0 <= r["score"] <= 1 for r in scored(spark, quality_votes.quality(spark, model, F.col("text"))))
    for examples in ([], [("a", 1)], [("a", 0), ("", 1)]):
        few = quality_votes.fit(examples, 0.5)
        assert all(0 <= r["score"] <= 1 for r in scored(spark, quality_votes.quality(spark, few, F.col("text"))))


def test_votes_equal_plain_cosines(random, plain_words):
    texts = invented(plain_words, random, 80)
    model = quality_votes.fit([(t, i % 2) for i, t in enumerate(texts)], prior=0.5)
    vectors = quality_votes.latent(model, quality_votes.term_counts(texts[:5]))
    for vector, score in zip(vectors, quality_votes.votes(model, vectors)):
        near = sorted(((float(vector @ v), y) for v, y in zip(model.vectors, model.labels)), reverse=True)[:quality_votes.NEIGHBOURS]
        weights = [(max(c, 1e-6) ** 4, y) for c, y in near]
        assert score == pytest.approx(sum(w * y for w, y in weights) / sum(w for w, _ in weights), abs=1e-3)


def test_labelled_texts_ignore_odd_labels(spark):
    documents = spark.createDataFrame([(1, "b"), (1, "a"), (2, None), (3, ""), (4, "long text"), (5, "e"), (None, "n")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (3, 0), (4, 0), (5, None), (5, 7), (None, 1)], "doc_id long, toxic int")
    assert labelled_texts(documents, labels, "toxic", 10, 9) == [("a", 1), ("long text", 0)]
    (_, (part, label)) = labelled_texts(documents, labels, "toxic", 10, 5)
    assert len(part) == 5 and part in "long text" and label == 0


def test_toxicity_is_learnt_from_long_texts_too(spark, random, plain_words):
    # Made-up insults that only texts longer than what is learnt of one hold.
    def text(toxic, size):
        words = random.choice(plain_words, size).astype(object)
        if toxic:
            words[random.random(size) < 0.03] = "zwaxor" + random.choice(["a", "en", "ish"])
        return " ".join(words)
    documents = spark.createDataFrame([(i, text(i % 2, 2500), i % 2) for i in range(200)], "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(documents, documents.select("doc_id", "toxic"), max_chars=3000)
    found = [r["predicted"] for r in scored(spark, toxicity.toxicity(spark, model, F.col("text")), [text(i % 2, 100) for i in range(100)])]
    assert np.mean(found[1::2]) > 0.85 and np.mean(found[::2]) < 0.05


def test_worst_words_equal_a_plain_version(random):
    sizes = random.integers(0, 200, 50)
    by_word, first_word = random.normal(size=sizes.sum()), np.concatenate([[0], np.cumsum(sizes)])
    for score, start, end in zip(toxicity.worst_words(by_word, first_word), first_word, first_word[1:]):
        worst = sorted(by_word[start:end], reverse=True)[:int(np.ceil(toxicity.WORST_WORDS * (end - start) ** 0.5))]
        assert score == pytest.approx(sum(worst) / max(len(worst), 1))


def test_toxicity_recall_on_held_out_documents_of_every_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = table(spark, folder, "labels").select("doc_id", "toxic").join(table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    found = toxicity.score_documents(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    toxic = found[found["toxic"] == 1]
    recall = toxic.groupby("lang")["predicted"].mean()
    assert found.loc[found["toxic"] == 0, "predicted"].mean() <= 0.02
    assert toxic["predicted"].mean() > 0.88 and recall.min() > 0.6, recall


def test_language_models_are_distributions(random, plain_words):
    texts = {"one": invented(plain_words, random, 20), "two": ["zu " * 9, "uzo ozu zo"]}
    models = language_id.estimate(texts)
    alphabet = [int(k) for k in models.keys[0]]
    for context in ("zu ", "ren", "xyz", " zo", "lob"):
        grams = [np.array([0, *(0 if c == " " else ord(c) for c in context), s], np.uint16) for s in alphabet]
        total = np.zeros(2)
        for gram in grams:
            key, back, found = int(language_id.packed(gram)[-1]), np.zeros(2), None
            for k in range(language_id.ORDER - 1, -1, -1):
                at, known = language_id._lookup(models.keys[k], np.array([key & (1 << 16 * (k + 1)) - 1], np.uint64))
                if known[0]:
                    found = np.exp(back + models.log_p[k][at[0]])
                    break
                at, known = language_id._lookup(models.keys[k - 1], np.array([key >> 16 & (1 << 16 * k) - 1], np.uint64))
                back += models.back_off[k - 1][at[0]] if known[0] else 0
            total += found
        # The rest belongs to letters never seen.
        assert (total <= 1 + 1e-4).all() and (total > 0.9).all()


def test_languages_on_held_out_documents(spark, sf01):
    documents = table(spark, sf01, "documents")
    found = language_id.label_documents(spark, sf01).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["rejected"].mean() < 0.01


def test_languages_of_odd_texts(spark, random, plain_words):
    models = language_id.fit({"one": invented(plain_words, random, 40), "two": [t.replace("o", "ø").replace("a", "å") for t in invented(plain_words, random, 40)]})
    found = scored(spark, language_id.identify(spark, models, F.col("text")))
    letterless = {0, 1, 2, 3, 7}
    for row in found:
        assert (row["lang_pred"] == "und") == (row["doc_id"] in letterless)
        assert 0 <= row["score"] <= 1 and (row["rejected"] or row["doc_id"] not in letterless)
    strange = scored(spark, language_id.identify(spark, models, F.col("text")), ["Съешь ещё этих мягких французских булок, да выпей чаю " * 3])
    assert strange[0]["rejected"]
    none = language_id.fit({})
    assert {r["lang_pred"] for r in scored(spark, language_id.identify(spark, none, F.col("text")))} == {"und"}


def test_language_limits_cover_all_labelled_texts(spark, random, plain_words):
    # Two made-up languages; one is written in texts longer than what is learnt of a text, under a column that clashes.
    one = invented(plain_words, random, 90, 30) + ["…", None]
    two = [t.replace("o", "ø").replace("a", "å") for t in invented(plain_words, random, 60, 400)]
    rows = [(i, t, "one", 0) for i, t in enumerate(one)] + [(1000 + i, t, "two", 0) for i, t in enumerate(two)]
    documents = spark.createDataFrame(rows + [(5000, "ba lo", None, 0)], "doc_id long, text string, lang string, model int")
    models = language_id.fit_on_documents(documents, per_language=20, max_chars=500)
    assert models.languages == ("one", "two")
    found = documents.select("lang", language_id.identify(spark, models, F.col("text")).alias("r")).select("lang", "r.*").toPandas()
    named = found[found["lang"].notna() & (found["lang_pred"] != "und")]
    assert (named["lang"] == named["lang_pred"]).all() and not named["rejected"].any()

    # The limits equal those of a plain version over the same texts.
    exact = language_id.limits_of_all(documents, models).limits
    for column, (own, foreign) in enumerate([(one, two), (two, one)]):
        steady = []
        for texts in (own, foreign):
            cost, sizes = language_id.costs(models, [t or "" for t in texts])
            cost, sizes = cost[sizes > 0, column], sizes[sizes > 0]
            steady.append((cost * sizes + models.usual[column] * 40) / (sizes + 40))
        want = max(steady[0].max(), np.quantile(steady[1], 0.5, method="inverted_cdf"))
        assert want <= exact[column] + 1e-9 and exact[column] - want <= 1 / language_id.COST_STEPS


def test_languages_of_an_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    models = language_id.fit_on_documents(documents)
    assert models.languages == ()
    assert documents.select(language_id.identify(spark, models, F.col("text"))).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_version(spark, random):
    texts = [" ".join(random.choice(["a", "b", "é ", "#x", "line\nline\n", "\x0b"], random.integers(0, 120))) for _ in range(60)]
    texts += [None, "", "\n \n \n", "a b c d e f g h " * 3, "x y\nx y\n x y\nx y", "<b>|&"]
    found = scored(spark, quality_rules.measures(F.col("text")), texts)
    assert [tuple(r)[1:6] for r in found] == [plain_measures(t) for t in texts]


def test_agreement_finds_the_poor_rule(random):
    truth = random.random(5000) < 0.7
    accuracy = np.array([[0.9, 0.7, 0.8, 0.3], [0.97, 0.98, 0.96, 0.95]])
    votes = np.where(random.random((5000, 4)) < accuracy[truth.astype(int)], truth[:, None], ~truth[:, None]).astype(int)
    votes[random.random(votes.shape) < 0.2] = -1
    patterns, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    learnt, good = quality_rules.agreement(patterns, counts.astype(float))
    assert np.abs(learnt - accuracy).max() < 0.06
    assert ((good[where.ravel()] > 0.5) == truth).mean() > 0.9


def test_rules_keep_clean_documents(spark, sf01):
    labels = table(spark, sf01, "labels").select("doc_id", F.col("quality").alias("label")).distinct()
    found = quality_rules.judge_documents(spark, sf01).join(labels, "doc_id").toPandas()
    assert not found.loc[found["base_failed"], "kept"].any()
    found = found[~found["base_failed"]]
    assert found.loc[found["label"] == 1, "kept"].mean() > 0.98
    assert found.loc[found["label"] == 0, "kept"].mean() < 0.5


def test_rules_on_an_empty_table(spark):
    empty = spark.createDataFrame([], quality_rules.MEASURES)
    assert quality_rules.judge(empty).columns == [*empty.columns, "quality"]


def test_neighbours_equal_brute_force_on_small_tables(spark, random):
    vectors = random.normal(size=(300, 16))
    vectors[50:90] = vectors[50]
    vectors[100] = vectors[101] * 2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (950, [0.0] * 16), (1000, [None] + [1.0] * 15), (1050, [float("nan")] + [1.0] * 15), (1100, [float("inf")] * 16)]
    found = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(found["query_id"]) == set(range(0, 300, 50))
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        cosines = unit @ unit[query]
        cosines[query] = -2
        best = np.lexsort((np.arange(300), -cosines.round(12)))[:5]
        assert part["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(part["score"], cosines[part["vec_id"]], atol=1e-14)
        hits += len(set(best) & set(part["vec_id"]))
    assert hits >= 27
    assert found[found["query_id"] == 50].sort_values("rank")["vec_id"].tolist() == [51, 52, 53, 54, 55]


def test_neighbours_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (3, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest.search(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], round(r["score"], 3)) for r in found] == [(2, 0.707), (3, 0.0)]
    assert nearest.search(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_among_repeated_rows_and_other_lengths(spark):
    rows = [(0, [1.0, 0.0], 7), (1, [1.0, 0.1], 7), (1, [1.0, 0.1], 7), (2, [1.0, 0.1], 7), (3, [0.0, 1.0], 7), (0, [1.0, 0.0], 7),
            (4, [1.0], 7), (5, [1.0, 0.0, 0.0], 7), (6, [], 7)]
    # A further column of a name that answers have too.
    found = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"), F.col("vec_id") % 4 == 0)
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found.orderBy("query_id", "rank").collect()] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]


def test_recall_on_stored_embeddings(spark, sf01):
    found = nearest.search_embeddings(spark, sf01).toPandas()
    rows = table(spark, sf01, "embeddings").toPandas()
    unit = np.array(rows["embedding"].tolist(), float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits, wanted = rows["vec_id"].to_numpy(), 0, 0
    for at in np.flatnonzero(ids % 50 == 0):
        cosines = unit @ unit[at]
        cosines[at] = -2
        best = set(ids[np.argsort(-cosines)[:5]])
        hits += len(best & set(found.loc[found["query_id"] == ids[at], "vec_id"]))
        wanted += 5
    assert hits / wanted >= 0.9


def test_queries_read_as_many_lists_as_they_need():
    # Made-up unit vectors: most in tight groups, some spread out between them.
    random = np.random.default_rng(4)
    groups = random.normal(size=(60, 32))
    vectors = np.concatenate([np.repeat(groups, 50, 0) + 0.05 * random.normal(size=(3000, 32)), random.normal(size=(600, 32))])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    graph = nearest.cluster(vectors, 60)
    read = [len(lists) for lists in graph.nearest(vectors, 1.2)]
    assert np.mean(read[:3000]) < 3 and np.mean(read[3000:]) > 10
    sizes = np.ones(60, int)
    assert min(len(lists) for lists in graph.nearest(vectors, 1.0, sizes=sizes, least=7)) == 7


def test_recall_holds_on_hundreds_of_lists(spark, random, tmp_path):
    # Made-up vectors without clusters, the hardest to find neighbours among.
    vectors = random.normal(size=(100_000, 64)).astype(np.float32)
    assert len(vectors) // nearest.LIST_SIZE == 400
    column = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 64).cast(pa.list_(pa.float32()))
    pq.write_table(pa.table({"vec_id": np.arange(len(vectors)), "embedding": column}), tmp_path / "embeddings.parquet")
    found = nearest.search(table(spark, str(tmp_path), "embeddings"), F.col("vec_id") % 250 == 7).toPandas()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, hits = np.arange(7, len(vectors), 250), 0
    for query in queries:
        cosines = vectors @ vectors[query]
        cosines[query] = -2
        hits += len(set(np.argpartition(-cosines, 5)[:5]) & set(found.loc[found["query_id"] == query, "vec_id"]))
    assert hits / (5 * len(queries)) >= 0.9
