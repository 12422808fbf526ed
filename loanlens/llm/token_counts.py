"""Exact token counts of whole texts from prefix tables.

For each distinct piece of text a table holds the token count of every prefix,
built by dynamic programming from the shorter prefixes. Sums over the pieces
give the count at every place of a document, so its length in tokens and the
place where a token budget runs out are look-ups; no text is encoded.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loanlens.llm.bpe import SPLIT, Vocabulary, prefix_table
from loanlens.llm.common import RecentCache, texts


class Counter:
    """Counts for one byte-level tokenizer given as the contents of its JSON
    file. Its special strings count as one token wherever a text holds them."""

    def __init__(self, tokenizer: bytes):
        self.vocabulary = Vocabulary.from_json(tokenizer)
        special = [regex.escape(t["content"]) for t in json.loads(tokenizer)["added_tokens"]]
        self.special = regex.compile(f"({'|'.join(special)})" if special else r"(?!)()")
        self.split = regex.compile(SPLIT)
        self.of_piece = RecentCache(lambda piece: prefix_table(self.vocabulary, piece.encode())[0][-1])

    def count(self, text: str, budgets: Sequence[int]) -> tuple[int, list[int]]:
        """Tokens of the text, and for each budget the UTF-8 bytes that so many
        first tokens cover. The counts up to each piece answer them all."""
        pieces, counts = [], []
        for k, part in enumerate(self.special.split(text)):
            found = [part] if k % 2 else self.split.findall(part)
            pieces += found
            counts += [1] if k % 2 else map(self.of_piece.__getitem__, found)
        ends = np.cumsum(np.array([0, *counts]))
        return int(ends[-1]), [len(text.encode()) if ends[-1] <= budget else self.covered(pieces, ends, budget) for budget in budgets]

    def covered(self, pieces: list[str], ends: np.ndarray, budget: int) -> int:
        whole = int(np.searchsorted(ends, budget, "right")) - 1
        left = budget - int(ends[whole])
        return len("".join(pieces[:whole]).encode()) + (self.bytes_of(pieces[whole], left) if left else 0)

    def bytes_of(self, piece: str, tokens: int) -> int:
        """Bytes that the first ``tokens`` tokens of a piece cover: walk back
        over the last tokens of its prefixes."""
        counts, last = prefix_table(self.vocabulary, piece.encode())
        end = len(counts) - 1
        while counts[end] > tokens:
            end -= len(last[end])
        return end


@lru_cache(1)
def counter(tokenizer: bytes) -> Counter:
    """One for each Python worker, which keeps it from task to task."""
    return Counter(tokenizer)


def token_counts(docs: DataFrame, tokenizer: bytes, limit: int = 1024, budgets: Sequence[int] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens, and where ``limit`` tokens end.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``,
    ``over_limit`` and ``limit_bytes`` (bytes that the first ``limit`` tokens
    cover). With ``budgets``, ``budget_bytes`` answers the same for each of them
    from the same pass. Null and empty texts have no bytes and no tokens; repeated rows
    give repeated rows; an empty table gives an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = counter(tokenizer)
        for batch in batches:
            sizes = [len(t.as_py().encode()) for t in batch["text"]]
            found = [of.count(t.as_py(), (limit, *budgets)) for t in batch["text"]]
            tokens, covered = [n for n, _ in found], [c for _, c in found]
            columns = {"doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_()), "limit_bytes": pa.array([c[0] for c in covered], pa.int64())}
            if budgets:
                columns["budget_bytes"] = pa.array([c[1:] for c in covered], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    kinds = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, limit_bytes long" + (", budget_bytes array<long>" if budgets else "")
    return texts(docs, id_col, text_col).mapInArrow(count, kinds)
