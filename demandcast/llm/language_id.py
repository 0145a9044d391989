"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model over the lower-case
letters of its texts and the gaps between words.  All models share, for every
n-gram length, one sorted array of packed n-grams, with each language's log
probability and back-off weight beside it.  A text belongs to the language
that spells it with the fewest bits per letter.

A text that even its best language spells much worse than that language's own
texts is rejected.  The limits come from all labelled texts, of any length,
that the models were not trained on: a rejected text costs its best model as
much as a foreign language does.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.text import held_out, letters, per_text, segment, table, text_slice

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
# Letters that a text is taken to hold besides its own when its cost is held against the limit, at the usual cost.
STEADY_LETTERS = 40
# Steps per nat in which texts are counted by cost, and the share of a language's own texts that its limit never rejects.
COST_STEPS = 200
KEPT = 0.999

RESULT = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("cross_entropy", T.DoubleType()), T.StructField("rejected", T.BooleanType())])


@dataclass(frozen=True)
class LanguageModels:
    """``keys[k]``: sorted packed (k+1)-grams; ``log_p[k]``, ``back_off[k]``: a column per language.

    ``usual`` and ``limits``: each language's cost per letter on its own
    texts, and the cost from which a text is rejected.
    """

    languages: tuple[str, ...]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    back_off: list[np.ndarray]
    floor: np.ndarray
    usual: np.ndarray
    limits: np.ndarray


def packed(symbols: np.ndarray) -> np.ndarray:
    """At each place, the 16-bit symbols of the ``ORDER``-gram that ends there, the last one lowest."""
    keys = symbols.astype(np.uint64)
    for back in range(1, ORDER):
        keys[back:] |= symbols[:-back].astype(np.uint64) << np.uint64(16 * back)
    return keys


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(packed(letters(texts)[0]), return_counts=True)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(keys, return_inverse=True)
    return found, np.bincount(where, values, len(found))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def estimate(texts: dict[str, list[str]]) -> LanguageModels:
    """Kneser-Ney models of the languages, each from its texts; no limits yet."""
    languages = tuple(sorted(texts))
    counted = [[_counts(texts[lang])] for lang in languages]
    for levels in counted:
        for length in range(ORDER - 1, 0, -1):
            # Lower orders count how many different symbols come before an n-gram.
            keys = levels[0][0] & np.uint64((1 << 16 * length) - 1)
            levels.insert(0, _sums(keys, np.ones(len(keys))))
    keys = [np.unique(np.concatenate([levels[k][0] for levels in counted])) for k in range(ORDER)]
    floor = np.full(len(languages), -np.log(max(len(keys[0]), 1) + 1), np.float32)
    log_p, back_off = [], []
    for k in range(ORDER):
        shape = (len(keys[k]), len(languages))
        log_p.append(np.zeros(shape, np.float32))
        back_off.append(np.zeros(shape, np.float32))
        for column, levels in enumerate(counted):
            found, count = levels[k]
            contexts, total = _sums(found >> np.uint64(16), count)
            _, kinds = _sums(found >> np.uint64(16), np.ones(len(found)))
            own = np.zeros(len(keys[k]))
            own[np.searchsorted(keys[k], found)] = np.maximum(count - DISCOUNT, 0)
            at, known = _lookup(contexts, keys[k] >> np.uint64(16))
            share = np.where(known, DISCOUNT * kinds[at] / total[at], 1.0)
            if k:
                shorter = np.searchsorted(keys[k - 1], keys[k] & np.uint64((1 << 16 * k) - 1))
                lower = np.exp(log_p[k - 1][shorter, column])
                place, held = _lookup(keys[k - 1], contexts)
                back_off[k - 1][place[held], column] = np.log(DISCOUNT * kinds / total)[held]
            else:
                lower = np.exp(floor[column])
            log_p[k][:, column] = np.log(np.where(known, own / total[at], 0) + share * lower)
    none = np.zeros(len(languages))
    return LanguageModels(languages, keys, log_p, back_off, floor, none, none + np.inf)


def costs(models: LanguageModels, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Nats per symbol for each text and language, and the number of symbols; none where there is no letter."""
    symbols, starts = letters(texts)
    grams = packed(symbols)
    at, known = _lookup(models.keys[-1], grams)
    log_p = models.log_p[-1][at]
    left = np.flatnonzero(~known)
    log_p[left] = 0
    for k in range(ORDER - 2, -1, -1):
        if not len(left):
            break
        context = (grams[left] >> np.uint64(16)) & np.uint64((1 << 16 * (k + 1)) - 1)
        at, held = _lookup(models.keys[k], context)
        log_p[left] += np.where(held[:, None], models.back_off[k][at], 0)
        at, known = _lookup(models.keys[k], grams[left] & np.uint64((1 << 16 * (k + 1)) - 1))
        log_p[left[known]] += models.log_p[k][at[known]]
        left = left[~known]
    log_p[left] += models.floor
    sizes = segment(np.add, (symbols != 0).astype(np.int64), starts)
    spent = -segment(np.add, log_p.astype(np.float64), starts)
    return spent / np.maximum(np.diff(starts), 1)[:, None], np.where(sizes > 0, np.diff(starts), 0)


def _steady(cost: np.ndarray, sizes: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Costs as they are held against the limits: those of short texts are drawn towards the usual ones."""
    return (cost * sizes + usual * STEADY_LETTERS) / (sizes + STEADY_LETTERS)


def calibrate(models: LanguageModels, texts: dict[str, list[str]]) -> LanguageModels:
    """Set the limits from texts that the models have not seen.

    A language's limit is what other languages' texts usually cost it, or
    what 99.9% of its own texts stay below if that is more.  Without another
    language it is twice the usual cost.
    """
    usual, limits = models.usual.copy(), models.limits.copy()
    for column, lang in enumerate(models.languages):
        own, sizes = costs(models, texts.get(lang) or [""])
        own, sizes = own[sizes > 0, column], sizes[sizes > 0]
        if not len(own):
            continue
        usual[column] = np.median(own)
        steady = _steady(own, sizes, usual[column])
        others = [t for other, part in texts.items() if other != lang for t in part]
        foreign, sizes = costs(models, others or [""])
        foreign = foreign[sizes > 0, column]
        other = np.median(foreign) if len(foreign) else 2 * usual[column]
        limits[column] = max(other, np.quantile(steady, KEPT))
    return replace(models, usual=usual, limits=limits)


def _learnt(part: list) -> list:
    """Those of a language's texts that are learnt: all but every fifth, which sets the limits."""
    return [x for i, x in enumerate(part) if i % 5 != 4 or len(part) < 5]


def fit(texts: dict[str, list[str]]) -> LanguageModels:
    """Models and limits from texts by language; every fifth text sets the limits, the rest are learnt."""
    if not texts:
        return LanguageModels((), [], [], [], *[np.zeros(0)] * 3)
    return calibrate(estimate({lang: _learnt(part) for lang, part in texts.items()}), {lang: part[4::5] or part for lang, part in texts.items()})


def identify(spark: SparkSession, models: LanguageModels, text: Column) -> Column:
    """``struct(lang_pred, score, cross_entropy, rejected)`` of a text.

    ``lang_pred`` is the cheapest language, the first in order on a tie, and
    ``und`` for NULL and texts without a letter, which are rejected with
    score 0.  ``score`` tells how clearly that language beats the others.
    """
    shared = spark.sparkContext.broadcast(models)

    def predict(texts: list[str]) -> list[np.ndarray]:
        m = shared.value
        if not m.languages:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)), np.ones(len(texts), bool)]
        cost, sizes = costs(m, texts)
        best = cost.argmin(1)
        lowest = cost.min(1)
        score = 1 / np.exp(-(cost - lowest[:, None]) * np.minimum(sizes, 100)[:, None]).sum(1)
        steady = _steady(lowest, sizes, m.usual[best])
        return [[m.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)], np.where(sizes > 0, score, 0),
                np.where(sizes > 0, lowest, 0), (steady > m.limits[best]) | (sizes == 0)]

    return per_text(predict, RESULT)(text)


def limits_of_all(documents: DataFrame, models: LanguageModels) -> LanguageModels:
    """``models`` with limits from every one of ``documents``, by the rule of ``calibrate``.

    One pass counts the documents by language model, cost and whether the
    model is that of their own ``lang``, so what reaches the driver does not
    grow with them.  A language without a document here keeps its limit.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    names = [f"model_{i}" for i in range(len(models.languages))]

    def measure(texts: list[str]) -> list[np.ndarray]:
        cost, sizes = costs(shared.value, texts)
        # Rounded up, so that a limit at a step rejects no text counted there.
        steps = np.ceil(_steady(cost, sizes[:, None], shared.value.usual) * COST_STEPS).astype(np.int32)
        steps[sizes == 0] = -1
        return list(steps.T)

    measured = per_text(measure, T.StructType([T.StructField(name, T.IntegerType()) for name in names]))
    counted = (documents.where(F.col("lang").isNotNull()).select("lang", measured(F.col("text")).alias("steps"))
               .select("lang", F.posexplode(F.array(*[F.col("steps")[name] for name in names])).alias("model", "step"))
               .where(F.col("step") >= 0)
               .groupBy("model", (F.col("lang") == F.array(*map(F.lit, models.languages))[F.col("model")]).alias("own"), "step")
               .count().collect())
    limits = models.limits.copy()
    for model in range(len(names)):
        own, foreign = ([(r["step"], r["count"]) for r in counted if r["model"] == model and r["own"] == side]
                        for side in (True, False))
        if own:
            other = _quantile(foreign, 0.5) if foreign else 2 * models.usual[model]
            limits[model] = max(other, _quantile(own, KEPT))
    return replace(models, limits=limits)


def _quantile(counts: list[tuple[int, int]], share: float) -> float:
    """The lowest cost that at least ``share`` of the texts do not exceed, from pairs of step and number."""
    steps, numbers = np.array(sorted(counts)).T
    upto = np.cumsum(numbers)
    return steps[np.searchsorted(upto, share * upto[-1])] / COST_STEPS


def fit_on_documents(documents: DataFrame, per_language: int = 1000, max_chars: int = 20_000) -> LanguageModels:
    """Learn from at most ``per_language`` documents of each language; all others set the limits.

    Takes the documents whose ``doc_id`` has the smallest hashes, so that
    reruns agree, and of longer texts ``max_chars`` characters in a row.
    """
    usable = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    # Of a common language, only about twice the wanted number, those of smallest hash, go on to be ranked in one task.
    sizes = usable.groupBy("lang").agg((2.0 * per_language / F.count(F.lit(1))).alias("share"))
    hashed = F.xxhash64("doc_id")
    ranked = (usable.select("lang", "doc_id").join(F.broadcast(sizes), "lang")
              .where(hashed / F.lit(2.0 ** 64) + 0.5 <= F.col("share")))
    picked = (ranked.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(hashed, "doc_id")))
              .where(F.col("place") <= per_language).select("lang", "doc_id").distinct())
    rows = (usable.select("lang", "doc_id", text_slice("text", "doc_id", max_chars).alias("text"))
            .join(F.broadcast(picked), ["lang", "doc_id"])
            .groupBy("lang", "doc_id").agg(F.min("text").alias("text")).orderBy("lang", "doc_id").collect())
    by_language: dict[str, list] = {}
    for row in rows:
        by_language.setdefault(row["lang"], []).append(row)
    by_language = {lang: part for lang, part in by_language.items() if any(map(str.isalpha, "".join(r["text"] for r in part)))}
    models = fit({lang: [r["text"] for r in part] for lang, part in by_language.items()})
    if not by_language:
        return models
    learnt = documents.sparkSession.createDataFrame(
        [(r["doc_id"],) for part in by_language.values() for r in _learnt(part)], T.StructType([documents.schema["doc_id"]]))
    return limits_of_all(documents.join(F.broadcast(learnt), "doc_id", "left_anti"), models)


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` and more for every document; held-out ones are never learnt from."""
    documents = table(spark, folder, "documents")
    models = fit_on_documents(documents.where(~held_out(3, 1)))
    return documents.select("doc_id", held_out(3, 1).alias("held_out"),
                            identify(spark, models, F.col("text")).alias("result")) \
        .select("doc_id", "held_out", "result.*")
