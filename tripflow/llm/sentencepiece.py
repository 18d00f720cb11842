"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a word once.  At each position
it reports, through its output links, every piece that ends there, and each of
them may improve the best score known for that position.  Following the best
pieces back from the end gives the encoding.

The models at hand store the rank of a merge instead of a probability.  Ranks
follow frequency, so piece r gets the log-probability of Zipf's law, -log(r + 2).
A model with probabilities (the unigram kind) keeps its own.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tripflow.llm import words as wd

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: Words whose encoding a task remembers.
REMEMBERED = 1 << 16

#: Text bytes handled at once.
PIECE_BYTES = 1_000_000

_DECODED_ROWS = 500

_UNITS = re.compile(r" *[^ ]+| +")


class Pieces:
    """The pieces of a model with byte fallback, and how to encode with them."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.automaton = None

    @classmethod
    def from_file(cls, path: str) -> Pieces:
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(model)) if not (model.IsByte(i) or model.IsControl(i) or model.IsUnknown(i) or model.IsUnused(i))]
        scores = [model.GetScore(i) for i in plain]
        ranked = all(s <= 0 and s == int(s) for s in scores)
        pieces = [("", 0.0)] * len(model)
        for i, score in zip(plain, scores):
            pieces[i] = (model.IdToPiece(i), -math.log(2 - score) if ranked else score)
        return cls(pieces, [model.PieceToId(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids, "automaton": None}

    def prepare(self) -> Pieces:
        """Build what a worker process needs: the automaton and the memory of words."""
        if self.automaton is not None:
            return self
        self.automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(self.pieces):
            if piece:
                self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.characters = {p for p, _ in self.pieces if len(p) == 1}
        self.encode_word = lru_cache(REMEMBERED)(self._encode_word)
        return self

    @cached_property
    def bytes_of(self) -> list[bytes]:
        """The bytes that each piece stands for."""
        found = [p.replace(BLANK, " ").encode() for p, _ in self.pieces]
        for b, i in enumerate(self.byte_ids):
            found[i] = bytes([b])
        return found

    def _encode_word(self, word: str) -> tuple[int, ...]:
        text = word.replace(" ", BLANK)
        # A blank sign of the text itself is no blank, so it goes as bytes too.
        if BLANK in word or not self.characters.issuperset(text):
            return self._encode_strange(word)
        best, back = [0.0] + [-math.inf] * len(text), [(0, 0.0, 0)] * (len(text) + 1)
        for last, piece in self.automaton.iter(text):
            score = best[last + 1 - piece[0]] + piece[1]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, piece
        out, at = [], len(text)
        while at:
            piece = back[at]
            out.append(piece[2])
            at -= piece[0]
        out.reverse()
        return tuple(out)

    def _encode_strange(self, word: str) -> tuple[int, ...]:
        """A word with characters that no piece has: those are spelled in bytes."""
        out, known = [], ""
        for c in word:
            if c != BLANK and (c == " " or c in self.characters):
                known += c
            else:
                out.extend(self._encode_word(known))
                out.extend(self.byte_ids[b] for b in c.encode())
                known = ""
        return (*out, *self._encode_word(known))

    def encode(self, text: str) -> list[int]:
        """The ids of a text, which starts with a blank that it doesn't have."""
        return list(chain.from_iterable(map(self.encode_word, _UNITS.findall(" " + text)))) if text else []

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode(errors="replace")


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _add_ids(batches: Iterator[pa.RecordBatch], pieces: Broadcast) -> Iterator[pa.RecordBatch]:
    known = pieces.value.prepare()
    for batch in wd.pieces(batches, most=PIECE_BYTES):
        ids = [None if t is None else np.array(known.encode(t), np.int32) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names, "ids"])


def _add_decoded(batches: Iterator[pa.RecordBatch], pieces: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _DECODED_ROWS):
            part = batch.slice(first, _DECODED_ROWS)
            ids, at = part["ids"].flatten().to_numpy(), 0
            texts: list[str | None] = []
            for n in pc.list_value_length(part["ids"]).to_pylist():
                texts.append(None if n is None else pieces.value.decode(ids[at : at + n].tolist()))
                at += n or 0
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


def _shared_pieces(docs: DataFrame, model: str | None) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(Pieces.from_file(model or default_model()))


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``ids``, the encoded whole ``text``; a null text has none, an empty one no pieces.

    A column ``ids`` of the input is replaced.  ``model`` is a file that the
    session's own machine can read; its pieces travel to the tasks.
    """
    docs = docs.drop("ids")
    pieces = _shared_pieces(docs, model)
    kind = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(lambda batches: _add_ids(batches, pieces), kind)


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; replaces a column of that name."""
    encoded = encoded.drop("decoded")
    pieces = _shared_pieces(encoded, model)
    kind = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(lambda batches: _add_decoded(batches, pieces), kind)


def encoded_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document its ``ids``, their number, and whether they decode to its text.

    Texts are encoded and decoded in one pass, so they enter Python only once.
    """
    pieces = _shared_pieces(docs, model)

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _add_decoded(_add_ids(batches, pieces), pieces):
            same = pc.fill_null(pc.equal(batch["text"], batch["decoded"]), True)  # null if both are
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], same], ["doc_id", "ids", "round_trip"])

    kind = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(both_ways, kind).select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"), "ids", "round_trip"
    )
