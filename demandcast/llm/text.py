"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a run of anything but ASCII white space, as ``bytes.split()`` cuts it.
WORD = r"[^\x20\x09-\x0D]+"

# Characters and texts handled at once; bounds the arrays a task holds, whatever the texts' lengths.
SLICE_CHARS = 1_500_000
SLICE_TEXTS = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: str) -> list[bytes]:
    """The UTF-8 words of a text."""
    return text.encode("utf-8", "surrogatepass").split()


def text_slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of at most ``SLICE_TEXTS`` texts that hold ``most`` characters at most, or one longer text alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and (held + len(text) > most or i - start >= SLICE_TEXTS):
            yield texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield texts[start:]


def per_text(function: Callable[[list[str]], list], returns: T.StructType) -> Callable[[Column], Column]:
    """A column function that gives each text a struct of ``returns``.

    ``function`` gets a list of texts (NULL read as empty) and returns one
    array per field.  The function counts as nondeterministic, so that a
    filter on its result does not make Spark run it twice.
    """
    kind = pa.struct([(f.name, {"double": pa.float64(), "long": pa.int64(), "integer": pa.int32(),
                                "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
                       [f.dataType.typeName()]) for f in returns.fields])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [x or "" for x in batch.to_pylist()]
            parts = [function(part) for part in text_slices(texts)]
            fields = [pa.concat_arrays([pa.array(part[i], type=f.type) for part in parts])
                      if parts else pa.array([], type=f.type) for i, f in enumerate(kind)]
            yield pa.StructArray.from_arrays(fields, fields=list(kind))

    return F.arrow_udf(apply, returnType=returns).asNondeterministic()


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For every code point its lower-case letter as a 16-bit symbol; 0 for what is no letter."""
    symbols = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            symbols[code] = min(ord(char.lower()[0]), 0xFFFF)
    return symbols


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts in one array, and where each text starts in it.

    Between words, and before and after each text, stands a single 0.  Each
    text's share ends with the 0 that follows its last word.
    """
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = _letter_table()[codes]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    keep[0] = True
    starts = np.ones(len(texts) + 1, np.int64)
    starts[1:] += np.cumsum([len(t) + 1 for t in texts])
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], kept_before[starts]


def segment(ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, empty: float = 0) -> np.ndarray:
    """``ufunc`` reduced over ``values[starts[i]:starts[i + 1]]``; ``empty`` where that holds nothing."""
    if not len(values):
        return np.full((len(starts) - 1, *values.shape[1:]), empty, values.dtype)
    reduced = ufunc.reduceat(values[:starts[-1]], np.minimum(starts[:-1], starts[-1] - 1), axis=0) \
        if starts[-1] else np.full((len(starts) - 1, *values.shape[1:]), empty, values.dtype)
    reduced[starts[:-1] == starts[1:]] = empty
    return reduced


def held_out(parts: int, part: int) -> Column:
    """Whether ``doc_id`` falls in the part of the documents from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def text_slice(text: str, key: str, chars: int) -> Column:
    """``text``, or of a longer one ``chars`` characters in a row, from a place that a hash of ``key`` picks."""
    places = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    return F.substr(F.col(text), (F.pmod(F.xxhash64(key), places) + 1).cast("int"), F.lit(chars))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int,
                   classes: tuple = (0, 1)) -> list[tuple[str, int]]:
    """At most ``per_class`` texts of each class, for a classifier that is fitted on the driver.

    Picks the labelled ``doc_id`` values with the smallest hashes, so that
    reruns agree.  Where a ``doc_id`` has several labels, the largest holds;
    where it has several texts, the first in code-point order stands for it.
    Of a text of more than ``max_chars`` characters, so many in a row are
    learnt from, picked by ``text_slice`` with the text itself as key.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(*classes)) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = None
    for value in classes:
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    rows = (documents.where(F.length("text") > 0).select("doc_id", text_slice("text", "text", max_chars).alias("text"))
            .join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
            .orderBy("doc_id").collect())
    return [(r["text"], r["label"]) for r in rows]
