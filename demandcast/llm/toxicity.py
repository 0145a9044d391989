"""Toxicity scores from character n-gram vectors.

A word is the mean of the vectors of its character n-grams, and a text the
mean of its worst words; a linear softmax over that mean tells whether the
text is toxic.  Vectors and softmax are trained together.  A misspelling or an
inflected form never seen in training shares most n-grams with the forms that
were, and so shares their vectors.

Labels mark whole documents, of which often only a few words are toxic.  So
training goes on with those words of the toxic documents that look worst to
the model so far.  Clean documents hold a stray bad-looking word now and then,
toxic ones several, so a text is scored by more of its words the longer it is.

The more words a clean document has, the worse its worst ones are by chance.
So where toxic begins depends on a document's length.  It is set from the
scores of all labelled documents, not only of the few that are trained on.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.text import held_out, labelled_texts, letters, per_text, segment, table, text_slice, text_slices

# Predicted toxic from this score on.
TOXIC_FROM = 0.3

NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 4

# A text of n words is scored by its worst ones, this many times the square root of n.
WORST_WORDS = 0.2

# Pull of every vector towards zero, as a share of it added to its gradient.
DECAY = 1e-6

# How much worse it is to take a clean text for toxic than to miss a toxic one.
CLEAN_WEIGHT = 5
# Step size of the training.
RATE = 0.1
# Each length from which another limit holds has so many clean and toxic texts to set it from.
CLEAN_PER_LIMIT, TOXIC_PER_LIMIT = 300, 30
# Steps in a logit by which texts are counted.
LOGIT_STEPS = 100
SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

MEASURED = T.StructType([T.StructField("counts", T.BooleanType()), T.StructField("doublings", T.IntegerType()),
                         T.StructField("step", T.IntegerType())])

# Odd multipliers that hash the letters of an n-gram, nearest first, and one start value per length.
_RANDOM = np.random.default_rng(20130131)
_MULTIPLIERS = _RANDOM.integers(1, 2**63, max(NGRAMS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STARTS = _RANDOM.integers(1, 2**63, max(NGRAMS) + 1, dtype=np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: each bucket's vector times the softmax weights of toxic less those of clean.

    A text is toxic from the last of ``limits`` on whose entry in ``doublings`` its length has reached.
    """

    weights: np.ndarray
    bias: float
    slope: float
    limits: np.ndarray
    doublings: np.ndarray


def _words_and_ngrams(symbols: np.ndarray):
    """For each n-gram length, each place's bucket and whether an n-gram of one word ends there.

    Also gives where each word starts.  A word's n-grams include the 0 before
    and after it, which stand for its start and end.
    """
    is_letter = symbols != 0
    place = np.arange(len(symbols))
    since_gap = place - np.maximum.accumulate(np.where(is_letter, 0, place))
    reach = since_gap + 1
    reach[1:] = np.where(is_letter[1:], reach[1:], since_gap[:-1] + 2)
    word_starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    hashed = symbols * _MULTIPLIERS[0]
    found = []
    for back in range(1, max(NGRAMS)):
        hashed[back:] += symbols[:-back] * _MULTIPLIERS[back]
        if back + 1 in NGRAMS:
            bucket = ((hashed + _STARTS[back + 1]) * _MULTIPLIERS[0]) >> np.uint64(64 - BUCKET_BITS)
            found.append((bucket.astype(np.int32), reach >= back + 1))
    return word_starts, found


def word_logits(weights: np.ndarray, symbols: np.ndarray, text_starts: np.ndarray):
    """How toxic each word is, before the bias, and where each text starts among the words."""
    word_starts, found = _words_and_ngrams(symbols)
    total, count = np.zeros(len(symbols), np.float32), np.zeros(len(symbols), np.int32)
    for bucket, whole in found:
        total += weights[bucket] * whole
        count += whole
    ends = np.append(word_starts, len(symbols))
    by_word = segment(np.add, total, ends) / np.maximum(segment(np.add, count, ends), 1)
    return by_word, np.searchsorted(word_starts, text_starts)


def worst_words(by_word: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """The mean over each text's most toxic words; 0 where it has no word."""
    sizes = np.diff(first_word)
    order = np.lexsort((-by_word, np.repeat(np.arange(len(sizes)), sizes)))
    most = np.ceil(WORST_WORDS * np.sqrt(sizes))
    counts = np.arange(len(by_word)) - np.repeat(first_word[:-1], sizes) < np.repeat(most, sizes)
    return segment(np.add, by_word[order] * counts, first_word) / np.maximum(most, 1)


def text_logits(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """The logit of each text's worst words; the bias alone where a text has no word."""
    return worst_words(*word_logits(model.weights, *letters(texts))) + model.bias


def _doublings(texts: list[str]) -> np.ndarray:
    """How often one character doubles within each text's length."""
    return np.array([max(len(text), 1).bit_length() - 1 for text in texts], np.int32)


def _limit(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that parts most toxic texts from the clean ones, given how many of each have each logit, lowest first."""
    if len(logits) < 2:
        return float(logits[0])
    clean, toxic = clean / clean.sum(), toxic / toxic.sum()
    # Misspellings never seen score below those learnt from, so across a gap the limit stays near the clean texts.
    levels = logits[:-1] + np.diff(logits) / 4
    gain = (1 - np.cumsum(toxic)[:-1]) - CLEAN_WEIGHT * (1 - np.cumsum(clean)[:-1])
    near = gain >= gain.max() - 0.01
    share = np.cumsum((clean + toxic)[:-1][near])
    return float(levels[near][np.searchsorted(share, 0.9 * share[-1])])


def _learnt(toxic: np.ndarray) -> np.ndarray:
    """Which texts are trained on: of each class, every fourth is kept from it."""
    return np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % 4 != 0


def _adam(parameters: list[np.ndarray], rate: float):
    """A step function that moves the parameters against their gradients."""
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    steps = 0

    def step(gradients):
        nonlocal steps
        steps += 1
        for p, g, (mean, square) in zip(parameters, gradients, state):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-8)
    return step


class _Means:
    """Means of the entries that ``index`` picks between ``starts``, and the way back for gradients."""

    def __init__(self, index: np.ndarray, starts: np.ndarray, entries: int):
        self.index, self.starts = index.astype(np.int32), starts
        self.size = np.maximum(np.diff(starts), 1).astype(np.float32)
        order = np.argsort(index, kind="stable")
        self.owner = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))[order]
        self.entry_starts = np.searchsorted(index[order], np.arange(entries + 1))

    def of(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([segment(np.add, row[self.index], self.starts) / self.size for row in rows])

    def back(self, gradient: np.ndarray) -> np.ndarray:
        return np.stack([segment(np.add, row[self.owner], self.entry_starts) for row in gradient / self.size])


def _first_weights(texts: list[str], toxic: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """By bucket, how many more toxic texts hold its n-grams than would by chance, in standard errors."""
    texts_with = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for i in np.flatnonzero(learnt):
        seen = np.zeros(1 << BUCKET_BITS, bool)
        for bucket, whole in _words_and_ngrams(letters([texts[i]])[0])[1]:
            seen[bucket[whole]] = True
        texts_with[int(toxic[i])] += seen
    expected = texts_with.sum(0) * toxic[learnt].mean()
    surplus = (texts_with[1] - expected) / np.sqrt(expected + 1)
    return np.sign(surplus) * np.maximum(np.abs(surplus) - 1.5, 0)


def _train(words: list[str], uses: np.ndarray, vectors: np.ndarray, softmax: np.ndarray, bias: np.ndarray,
           steps: int) -> None:
    """Train n-gram vectors and softmax jointly, in place, on words and how often clean and toxic texts use them."""
    symbols = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-16-le", "surrogatepass"), "<u2")
    word_starts, found = _words_and_ngrams(symbols)
    whole = np.stack([w for _, w in found], 1)
    used, ngram_ids = np.unique(np.stack([b for b, _ in found], 1)[whole], return_inverse=True)
    before = np.concatenate([[0], np.cumsum(whole.sum(1))])
    in_words = _Means(ngram_ids, before[np.append(word_starts, len(symbols))], len(used))

    own = vectors[:, used]
    step = _adam([own, softmax, bias], RATE)
    # Both classes weigh the same.
    share = (uses / uses.sum(1, keepdims=True) / 2).astype(np.float32)
    for _ in range(steps):
        x = in_words.of(own)
        logits = softmax @ x + bias[:, None]
        chance = np.exp(logits - logits.max(0))
        error = (chance / chance.sum(0) * share.sum(0) - share).astype(np.float32)
        step([in_words.back(softmax.T @ error) + DECAY * own, error @ x.T, error.sum(1)])
    vectors[:, used] = own


def fit(examples: list[tuple[str, int]], steps: int = 15, rounds: int = 3, seed: int = 7) -> ToxicityModel:
    """Train on (text, 1 if toxic else 0).  Without both classes, every text scores as clean.

    Each round trains on all words of clean texts and on those of toxic texts
    that look worst to the model so far.
    """
    examples = [(text, label) for text, label in examples if any(map(str.isalpha, text))]
    truth = np.array([label for _, label in examples], bool)
    if len(set(truth)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 1.0, np.array([2.0]), np.array([0]))
    texts = [text for text, _ in examples]
    symbols, text_starts = letters(texts)
    word_starts = np.flatnonzero((symbols[1:] != 0) & (symbols[:-1] == 0)) + 1
    first_word = np.searchsorted(word_starts, text_starts)
    spelled = symbols[1:-1].astype("<u2").tobytes().decode("utf-16-le", "surrogatepass").split("\0")
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(spelled))}
    names, word_ids = list(vocabulary), np.fromiter((vocabulary[word] for word in spelled), np.int64)
    text_of = np.repeat(np.arange(len(truth)), np.diff(first_word))
    random = np.random.default_rng(seed)
    learnt = _learnt(truth)
    vectors = random.normal(0, 0.01, (DIMENSIONS, 1 << BUCKET_BITS)).astype(np.float32)
    vectors[0] = _first_weights(texts, truth, learnt)
    softmax, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    softmax[:, 0] = -0.5, 0.5
    for turn in range(rounds + 1):
        weights = (softmax[1] - softmax[0]) @ vectors
        by_word = np.concatenate([word_logits(weights, *letters(part))[0] for part in text_slices(texts)])
        if turn < rounds:
            # A toxic text gives its worst words, up to half-way down to a usual one; a clean text gives all.
            bad = by_word >= (segment(np.maximum, by_word, first_word)[text_of] + np.median(by_word)) / 2
            uses = np.stack([np.bincount(word_ids[chosen], minlength=len(names))
                             for chosen in (learnt[text_of] & ~truth[text_of], learnt[text_of] & truth[text_of] & bad)])
            seen = np.flatnonzero(uses.any(0))
            _train([names[i] for i in seen], uses[:, seen], vectors, softmax, bias, steps)
    worst = worst_words(by_word, first_word)
    # Texts not trained on tell where toxic begins: the most toxic ones caught for few clean ones.
    told = ~learnt if len(set(truth[~learnt])) == 2 else np.ones(len(truth), bool)
    bias = float(bias[1] - bias[0])
    logits, at = np.unique(worst[told] + bias, return_inverse=True)
    limit = _limit(logits, *(np.bincount(at[truth[told] == label], minlength=len(logits)) for label in (False, True)))
    slope = 3 / max(np.median(worst[told & truth]) + bias - limit, 0.1)
    return ToxicityModel((softmax[1] - softmax[0]) @ vectors, bias, float(slope), np.array([limit]), np.array([0]))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """``struct(score, predicted)`` of a text: its chance of being toxic, and 1 from ``TOXIC_FROM`` on.

    NULL and texts without a letter score as a text of no toxic word does.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(texts: list[str]) -> list[np.ndarray]:
        m = shared.value
        limit = m.limits[np.searchsorted(m.doublings, _doublings(texts), "right") - 1]
        above = m.slope * (text_logits(m, texts) - limit) + np.log(TOXIC_FROM / (1 - TOXIC_FROM))
        chance = 1 / (1 + np.exp(-np.clip(above, -50, 50)))
        return [chance.astype(np.float64), (chance >= TOXIC_FROM).astype(np.int32)]

    return per_text(score, SCORE)(text)


def _count_logits(documents: DataFrame, labels: DataFrame, model: ToxicityModel, learnt: list[str], max_chars: int) -> np.ndarray:
    """Rows of ``doublings, step, clean, toxic``: how many labelled texts score so at that length.

    Texts whose slice of ``max_chars`` characters is among those ``learnt`` don't count.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    # As Spark's xxhash64 gives them.
    known = np.array([xxhash.xxh64_intdigest(text.encode(), 42) for text in learnt], np.uint64).astype(np.int64)

    def measure(texts: list[str]) -> list[np.ndarray]:
        m = shared.value
        # Rounded up, so that a limit above a step is above all texts counted there.
        steps = np.ceil(text_logits(m, texts) * LOGIT_STEPS).astype(np.int32)
        return [np.array([any(map(str.isalpha, text)) for text in texts], bool), _doublings(texts), steps]

    # Scored before the join, so that no text is shuffled.
    fresh = ~F.coalesce(F.xxhash64(text_slice("text", "text", max_chars)).isin(known.tolist()), F.lit(False))
    scored = documents.where(fresh).select("doc_id", per_text(measure, MEASURED)(F.col("text")).alias("m")) \
        .select("doc_id", "m.*").where("counts")
    truth = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = scored.join(truth, "doc_id").groupBy("doublings", "step") \
        .agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).collect()
    return np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 4)


def _limits_by_length(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The limits, and the doublings of length from which each holds; none if a class has no text."""
    enough = np.array([CLEAN_PER_LIMIT, TOXIC_PER_LIMIT])
    starts, held = [0], np.zeros(2, np.int64)
    for doublings in np.unique(counts[:, 0]):
        # A new limit begins once the texts before it and those from it on are both enough.
        if (held >= enough).all() and (counts[counts[:, 0] >= doublings, 2:].sum(0) >= enough).all():
            starts.append(int(doublings))
            held = np.zeros(2, np.int64)
        held = held + counts[counts[:, 0] == doublings, 2:].sum(0)
    limits = []
    for start, end in zip(starts, [*starts[1:], np.inf]):
        part = counts[(counts[:, 0] >= start) & (counts[:, 0] < end)]
        if not part[:, 2:].sum(0).all():
            return np.array([]), np.array([])
        steps, at = np.unique(part[:, 1], return_inverse=True)
        limits.append(_limit(steps / LOGIT_STEPS, *(np.bincount(at, part[:, column]) for column in (2, 3))))
    return np.array(limits), np.array(starts)


def fit_on_labels(documents: DataFrame, labels: DataFrame, per_class: int = 900,
                  max_chars: int = 10_000) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many clean documents, and on ``max_chars`` characters of a longer one.

    All other labelled documents, of any length, tell where toxic begins.
    """
    examples = [(text, label) for text, label in labelled_texts(documents, labels, "toxic", per_class, max_chars)
                if any(map(str.isalpha, text))]
    model = fit(examples)
    if len({label for _, label in examples}) < 2:
        return model
    learnt = _learnt(np.array([label for _, label in examples], bool))
    limits, doublings = _limits_by_length(
        _count_logits(documents, labels, model, [text for (text, _), own in zip(examples, learnt) if own], max_chars))
    return replace(model, limits=limits, doublings=doublings) if len(limits) else model


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; held-out ones are never learnt from."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_on_labels(documents, labels.where(~held_out(4, 2)))
    return documents.select("doc_id", held_out(4, 2).alias("held_out"),
                            toxicity(spark, model, F.col("text")).alias("result")) \
        .select("doc_id", "held_out", "result.*")
