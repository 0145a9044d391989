"""Quality rules that vote, with accuracies learnt from how far they agree.

Simple measures of a text feed rules that each vote good or bad or abstain.
No labels are needed: expectation-maximisation over all documents' vote
patterns estimates how accurate each rule is, and from that the probability
that a document is good.  One failed rule thus need not reject a document, as
it would if all had to pass.
"""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.text import per_text, table, words
from demandcast.storage import new_run_dir

WHITE_SPACE = "\x20\x09\x0A\x0B\x0C\x0D"
SYMBOLS = "#*$%&|<>"
UPPER_CASE = string.ascii_uppercase.encode()
SIGNS = (string.punctuation + string.digits).encode()

# Passages that repeat are found by windows of so many words.
REPEAT_WINDOW = 8

MEASURES = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_signs", "n_distinct")])

_WINDOW_FACTORS = np.random.default_rng(8).integers(1, 2**63, REPEAT_WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of words found twice or more, given a hash of each word."""
    n = len(hashes) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    windows = sum(hashes[i:i + n] * factor for i, factor in enumerate(_WINDOW_FACTORS))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    edges[:n] += found
    edges[REPEAT_WINDOW:] -= found
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    found = words(text)
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE_SPACE))
    spelled = text.encode("utf-8", "surrogatepass")
    hashes = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    return (len(found), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            lines.total() - len(lines), repeated_words(hashes), lines.total(),
            len(spelled) - len(spelled.translate(None, UPPER_CASE)), len(spelled) - len(spelled.translate(None, SIGNS)),
            len(set(found)))


def measures(text: Column) -> Column:
    """``struct`` of ``MEASURES``; NULL counts as the empty text."""
    return per_text(lambda texts: list(zip(*map(measure, texts))), MEASURES)(text)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _rule(good: Column, bad: Column) -> Column:
    return F.when(bad, 0).when(good, 1)


def rules() -> dict[str, Column]:
    """Votes over the measures: 1 for good, 0 for bad, NULL to abstain."""
    symbols, upper = _share("n_symbols", "word_chars"), _share("n_upper", "word_chars")
    signs = _share("n_signs", "word_chars")
    copied, repeated = _share("n_dup_lines", "n_lines"), _share("n_repeat_words", "n_words")
    varied, length = _share("n_distinct", "n_words"), _share("word_chars", "n_words")
    return {
        "few_symbols": _rule(symbols < 0.03, symbols > 0.1),
        "mostly_letters": _rule(signs < 0.08, signs > 0.12),
        "few_capitals": _rule(upper < 0.15, upper > 0.4),
        "few_copied_lines": _rule((copied < 0.05) & (F.col("n_lines") > 1), copied > 0.3),
        "few_repeated_passages": _rule(repeated < 0.05, repeated > 0.3),
        "varied_words": _rule(varied > 0.3, (varied < 0.1) & (F.col("n_words") < 2000)),
        "usual_word_length": _rule(length.between(3, 12), ~length.between(2, 20)),
        "long_enough": _rule(F.col("n_words") >= 40, F.col("n_words") < 10),
    }


def agreement(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Each rule's accuracy on bad and on good documents, and each vote pattern's probability of being good.

    ``votes``: patterns by rules, 1, 0 or -1 for abstaining; ``counts``: the
    documents of each pattern.  The start, and the limits of each accuracy,
    tell good from bad: rules seldom vote against a good document, while a bad
    one passes many.
    """
    against, voted = (votes == 0).astype(float), (votes >= 0).astype(float)
    blamed, prior = np.array([[0.5], [0.02]]) * np.ones(votes.shape[1]), 0.8
    for _ in range(rounds):
        chance = against @ np.log(blamed).T + (voted - against) @ np.log(1 - blamed).T
        good = 1 / (1 + (1 - prior) / prior * np.exp(np.clip(chance[:, 0] - chance[:, 1], -50, 50)))
        weight = np.stack([1 - good, good]) * counts
        # Some documents' worth of belief in the start steadies rules that hardly vote.
        blamed = (weight @ against + [[5], [0.2]]) / (weight @ voted + 10)
        blamed = np.clip(blamed, [[0.2], [0.002]], [[0.98], [0.05]])
        prior = np.clip((good * counts).sum() / max(counts.sum(), 1), 0.2, 0.95)
    return np.stack([blamed[0], 1 - blamed[1]]), good


def judge(measured: DataFrame) -> DataFrame:
    """Add ``quality``, the probability of being good, to rows that hold the measures.

    Reads ``measured`` twice, so it should be a stored table.  Only the
    number of documents of each vote pattern reaches the driver, at most
    three to the power of the number of rules.
    """
    pattern = F.concat(*[F.coalesce(vote.cast("string"), F.lit("-")) for vote in rules().values()])
    voted = measured.withColumn("votes", pattern)
    counted = voted.groupBy("votes").count().orderBy("votes").collect()
    if not counted:
        return measured.withColumn("quality", F.lit(None).cast("double"))
    votes = np.array([[-1 if v == "-" else int(v) for v in row["votes"]] for row in counted])
    _, good = agreement(votes, np.array([row["count"] for row in counted], float))
    posterior = measured.sparkSession.createDataFrame(
        [(row["votes"], float(p)) for row, p in zip(counted, good)], "votes string, quality double")
    return voted.join(F.broadcast(posterior), "votes", "left").drop("votes")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails the base limits, and whether it is kept.

    A document of fewer than 20 words, or of which over 30% of the words
    repeat, is out at once; the others are kept if they are more likely good
    than bad.
    """
    stored = new_run_dir(spark, "quality_rules")
    table(spark, folder, "documents").select("doc_id", measures(F.col("text")).alias("m")) \
        .select("doc_id", "m.*").write.parquet(stored)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge(spark.read.parquet(stored)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
