"""Encoding: equal to the tokenizer libraries, whole texts, files read back."""

import hashlib
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm import sentencepiece_bpe, token_files

# Made-up texts, some of them broken on purpose.
ODD_TEXTS = ["", " ", "  a", "a  ", "\n", "\n\n a\n", "▁▁x ▁", "日本語 テキスト", "a😀b 😀", "a\tb\r\n", "a" * 40, " " * 20 + "x",
             "\0a", "é" * 30, "é x", "<s> </s> <0x41>", "don't    stop", "word,, word. WORD!!", "x" * 3000 + " end",
             "<|endoftext|> a<|endoftext|>b", "İstanbul ΣΑΣ 12,5%"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def own(model_file):
    return sentencepiece_bpe.PieceTokenizer(model_file)


def test_pieces_equal_the_library_on_odd_texts(library, own):
    for text in ODD_TEXTS:
        assert own.encode(text) == library.encode(text), text
        assert own.decode(own.encode(text)) == library.decode(library.encode(text)), text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcdehinorst THE.,!\n▁é日1", max_size=80))
def test_pieces_equal_the_library(library, own, text):
    assert own.encode(text) == library.encode(text)


def test_pieces_survive_a_full_memory(library, own, monkeypatch):
    monkeypatch.setattr(sentencepiece_bpe, "WORDS_KEPT", 3)
    text = "some words come back and some words do not, some do"
    for _ in range(3):
        assert own.encode(text) == library.encode(text)


def test_encoded_column_describes_ids_and_text(spark, library):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None, None])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in rows.select("doc_id", sentencepiece_bpe.encoded(spark, F.col("text")).alias("e"))
             .select("doc_id", "e.*").collect()}
    assert len(found) == len(ODD_TEXTS) + 2
    for i, text in enumerate([*ODD_TEXTS, "", ""]):
        ids = library.encode(text)
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_the_library_s_ids_in_order(spark, encoding):
    texts = [*ODD_TEXTS, None, "repeated row", "repeated row"]
    ids = random.Random(3).sample(range(1000), len(texts))
    ids[-1] = ids[-2]
    rows = spark.createDataFrame([(i, t, 7) for i, t in zip(ids, texts)], "doc_id long, text string, n_tokens int") \
        .repartition(5)
    path = tempfile.mkdtemp(prefix="token-files-") + "/out"
    token_files.write_token_files(rows, path, encoding=encoding)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in zip(ids, texts)}
    assert [r["doc_id"] for r in found] == sorted(ids)
    start = 0
    for row in found:
        assert row["tokens"] == wanted[row["doc_id"]]
        assert (row["start"], row["n_tokens"]) == (start, len(row["tokens"]))
        start += row["n_tokens"]


def test_crc_covers_the_ids_as_32_bit_integers(spark):
    rows = spark.createDataFrame([([1, 2, 70000],), ([2],)], "tokens array<int>")
    found = [r[0] for r in rows.select(token_files.ids_crc32(F.col("tokens"))).collect()]
    assert found == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ([1, 2, 70000], [2])]


def test_token_files_of_an_empty_table(spark):
    path = tempfile.mkdtemp(prefix="token-files-") + "/out"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_token_files(spark, path).count() == 0
