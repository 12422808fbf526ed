"""Byte-level encoding and decoding of whole texts by tree reduction.

Token sequences form a monoid: the encoding of a text follows from those of its
halves. Inside a piece of text the neighbours are joined by encoding a window
over the seam anew and widening it until the tokens outside are proven stable;
between pieces, which are encoded separately, joining is concatenation. Decoding
concatenates the bytes of the tokens up the same tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loanlens.llm.bpe import SPLIT, Vocabulary, encode_tree
from loanlens.llm.common import RecentCache, texts

LEAF = 4096


class Codec:
    """Encoder and decoder for a vocabulary given as lines of token and rank."""

    def __init__(self, ranks: bytes):
        self.vocabulary = Vocabulary.from_ranks(ranks)
        self.split = regex.compile(SPLIT)
        self.of_piece = RecentCache(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        return np.array([self.vocabulary.ids[t] for t in encode_tree(self.vocabulary, piece.encode())], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.of_piece.__getitem__, self.split.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) > LEAF:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.vocabulary.by_id.__getitem__, ids.tolist()))


@lru_cache(1)
def codec(ranks: bytes) -> Codec:
    """One for each Python worker, which keeps it from task to task."""
    return Codec(ranks)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (binary, little-endian
    unsigned 32-bit). Null and empty texts give no ids; repeated rows give
    repeated rows; an empty table gives an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = codec(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([of.encode(t.as_py()) for t in batch["text"]], pa.binary())], ["doc_id", "ids"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``bytes``, what the ids of each row of ``encode`` spell. Null ids
    give null bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = codec(ranks)
        for batch in batches:
            spelled = [None if x is None else of.decode(np.frombuffer(x, "<u4")) for x in (y.as_py() for y in batch["ids"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(spelled, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, bytes binary")
