"""Token ids in Parquet files that can be read in part.

The files hold one row per document in ascending ``doc_id`` order, with the
ids as a list column and their number and position as plain columns.  Ids are
dictionary-encoded, or delta-encoded where a vocabulary is too large for that;
row groups and pages have set sizes, and Spark writes page indexes.  So a
reader can fetch the counts without the ids, or the pages of a few documents.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm.text import table, text_slices
from demandcast.storage import new_run_dir

END_ID = 2
ROW_GROUP_BYTES = 64 * 1024 * 1024
PAGE_BYTES = 1024 * 1024

# Words remembered in each Python process, about 200 bytes each; beyond that it starts afresh.
WORDS_KEPT = 400_000

# Signs after a word that are encoded apart from it; an apostrophe may belong to it.
ENDING = string.punctuation.replace("'", "")

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"


class WordTokenizer(dict):
    """Maps each word seen to its ids as little-endian 32-bit integers.

    For vocabularies that ignore case and white space and encode runs of
    letters apart from other signs, so that what stands between spaces and line
    ends is encoded on its own, and most words reach the merge model directly.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Letters as the merge model wants them, their bytes written as one character each.
        small = [chr(code) for code in range(256) if chr(code).isalpha() and chr(code).islower()]
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in small}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(ENDING)
        if letters.isalpha() and max(letters) < "\u0100":
            small = letters.lower()
            if small == word:
                ids = struct.pack("<%dI" % len(found := self.model.tokenize(small.translate(self.spelling))), *[t.id for t in found])
            else:
                ids = self[small] + (self[word[len(letters):]] if letters != word else b"")
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids."""
        if len(self) > WORDS_KEPT:
            self.clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _encoder(definition, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(definition.value), np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in text_slices([t or "" for t in batch["text"].to_pylist()]):
                ids = [x + end for x in tokenizer.encode(texts)]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                tokens = pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(np.full(len(texts), part, np.int32)),
                     pa.array(start + edges[:-1]), pa.array(sizes), tokens],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                start += int(edges[-1])
                at += len(texts)
    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID,
                      encoding: str = "dictionary", row_group_bytes: int = ROW_GROUP_BYTES,
                      page_bytes: int = PAGE_BYTES) -> None:
    """Write the ids of each document's text, NULL read as empty, and ``end_id`` to a new folder.

    ``encoding`` is ``dictionary`` or ``delta``.  Rows of one ``doc_id`` are
    put in the order of their texts' hashes, so that reruns agree.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    ordered = documents.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    (ordered.mapInArrow(_encoder(definition, end_id), FILE_SCHEMA).write
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", encoding == "dictionary")
     .option("parquet.dictionary.page.size", page_bytes)
     .option("parquet.writer.version", "PARQUET_1_0" if encoding == "dictionary" else "PARQUET_2_0")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens``; ``start`` counts the ids of all documents before.

    Only the number of ids in each file's part of the corpus reaches the driver.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before, parts = 0, []
    for row in sizes:
        parts.append((row["part"], before))
        before += row["n"]
    starts = spark.createDataFrame(parts, "part int, part_start long")
    return rows.join(F.broadcast(starts), "part") \
        .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def ids_crc32(tokens: Column) -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian 32-bit integers."""
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = batch.values.to_numpy().astype("<u4", copy=False)
            edges = batch.offsets.to_numpy()
            yield pa.array([zlib.crc32(ids[a:z]) for a, z in zip(edges, edges[1:])], pa.int64())
    return F.arrow_udf(apply, returnType="long")(tokens)


def documents_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document, and describe them as read back: ``doc_id, start, n_tokens, ids_crc32``."""
    path = new_run_dir(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("tokens")).alias("ids_crc32"))
