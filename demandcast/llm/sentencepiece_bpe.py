"""SentencePiece byte-pair encoding by a table of prefixes, and decoding.

Of all tokens that end at some place of a text, exactly one can be the last
token of the text up to there: the one that forms a compatible pair with the
last token of the text before it.  Two tokens are compatible if merging their
joined text gives just these two.  So one pass over a word, with an automaton
that lists the tokens ending at each place, fills a table of last tokens, from
which the ids are read backwards.

Words are encoded one by one and remembered, since no token reaches over a
space that follows a word.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.text import per_text, table

SPACE = "▁"
SPACED = re.compile(" +[^ ]*")

# Words remembered in each Python process, about 250 bytes each; beyond that it starts afresh.
WORDS_KEPT = 600_000

ENCODED = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                        T.StructField("decoded_sha256", T.StringType())])


class PieceTokenizer(dict):
    """Encodes as the library does with a model of merged pieces, byte fallback and no text normalisation.

    Maps each word seen to its ids.  A word goes up to the next space; the one
    space before it is left out, further ones and line ends are kept.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.piece_of = {i: model.id_to_piece(i) for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.rank = {piece: -model.get_score(i) for i, piece in self.piece_of.items()}
        self.bytes_of = [self.piece_of.get(i, "").replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        self.digits_of = [str(i) for i in ids]
        # A word's ending of such signs is encoded apart, as no piece joins a letter and one of them.
        joined = {b for piece in self.rank for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.ending = "".join(c for c in string.punctuation if c not in joined)
        self._start()

    def _start(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for token, piece in self.piece_of.items():
            self.automaton.add_word(piece, (token, len(piece)))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.endings: dict[str, tuple[int, ...]] = {}

    def __reduce__(self):
        made = ("automaton", "compatible", "endings")
        return _restored, ({k: v for k, v in self.__dict__.items() if k not in made},)

    def _merged(self, text: str) -> list[str]:
        """Join the neighbours that form the best-ranked piece, the leftmost first, until none do."""
        parts, none = list(text), len(self.rank) + 1e9
        while len(parts) > 1:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            ranks = [self.rank.get(piece, none) for piece in joined]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [joined[at]]
        return parts

    def _fits(self, before: int, token: int) -> bool:
        pair = [self.piece_of[before], self.piece_of[token]]
        known = self.compatible[before << 32 | token] = self._merged("".join(pair)) == pair
        return known

    def _ids(self, text: str) -> tuple[int, ...]:
        """Fill the table of last tokens, then read it backwards."""
        # At n, the token that the first n characters end with; -1 at the start and after a character in no piece.
        last, lengths, compatible = [-1] * (len(text) + 1), [1] * (len(text) + 1), self.compatible
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                before = last[end - length]
                if before < 0 or compatible.get(before << 32 | token) or (
                        before << 32 | token not in compatible and self._fits(before, token)):
                    last[end] = token
                    lengths[end] = length
        found, end = [], len(text)
        while end:
            if last[end] >= 0:
                found.append(last[end])
            else:
                found += [self.byte_ids[b] for b in reversed(text[end - 1].encode("utf-8", "replace"))]
            end -= lengths[end]
        return tuple(reversed(found))

    def __missing__(self, word: str) -> tuple[int, ...]:
        rest = word.rstrip(self.ending)
        if rest != word and rest[-1:].isalpha():
            ending = word[len(rest):]
            if ending not in self.endings:
                self.endings[ending] = self._ids(ending)
            ids = self[rest] + self.endings[ending]
        else:
            rest = word.lstrip(" ")
            # Before a line end stands a space that is not in the text.
            ids = self._ids(SPACE * (len(word) - len(rest) + (rest[:1] != "\n")) + rest)
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """All ids of a text, without begin or end ids."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self.endings.clear()
        if len(self.compatible) > WORDS_KEPT:
            self.compatible.clear()
        if not text:
            return []
        text = text.replace(SPACE, " ").replace("\n", " \n")
        if "  " in text or text[0] == " ":
            found = [part[1:] for part in SPACED.findall(" " + text)]
        else:
            found = text.split(" ")
        return list(chain.from_iterable(map(self.__getitem__, found)))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _restored(state: dict) -> PieceTokenizer:
    tokenizer = PieceTokenizer.__new__(PieceTokenizer)
    tokenizer.__dict__.update(state)
    tokenizer._start()
    return tokenizer


def digests(tokenizer: PieceTokenizer, text: str) -> tuple[int, str, str]:
    """Number of ids, and SHA-256 of the ids in decimal, joined by commas, and of the decoded text."""
    ids = tokenizer.encode(text)
    listed = ",".join(map(tokenizer.digits_of.__getitem__, ids))
    return (len(ids), hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())


def encoded(spark: SparkSession, text: Column, model_file: str | None = None) -> Column:
    """``struct(n_tokens, ids_sha256, decoded_sha256)`` of a text; NULL counts as the empty text."""
    shared = spark.sparkContext.broadcast(PieceTokenizer(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return per_text(lambda texts: list(zip(*[digests(shared.value, t) for t in texts])), ENCODED)(text)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every document."""
    return table(spark, folder, "documents").select("doc_id", encoded(spark, F.col("text")).alias("e")) \
        .select("doc_id", "e.*")
