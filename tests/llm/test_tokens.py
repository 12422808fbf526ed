"""Encoding, token counts and packing against the tokenizer libraries."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm import packing, token_counts, tree_bpe
from loanlens.llm.bpe import SPLIT
from loanlens.llm.common import tokenizer_file

WORDS, BYTES, RANKS = "word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def codec():
    return tree_bpe.Codec(tokenizer_file(RANKS))


@pytest.fixture(scope="module")
def reference(codec):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=codec.vocabulary.ids, special_tokens={})


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("aehinorst  \n'-0é漢😀"), max_size=80))
def test_tree_encoding_equals_library(codec, reference, text):
    ids = np.frombuffer(codec.encode(text), "<u4")
    assert ids.tolist() == reference.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet=st.sampled_from("aehinorst  \n'-0é漢😀"), max_size=60), st.lists(st.integers(0, 20), min_size=3, max_size=3))
def test_prefix_counts_equal_library(text, budgets):
    counter, tokenizer = token_counts.counter(tokenizer_file(BYTES)), library(BYTES)
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    spelled = {i: t for t, i in counter.vocabulary.ids.items()}
    assert counter.count(text, budgets) == (len(ids), [sum(len(spelled[i]) for i in ids[:budget]) for budget in budgets])


def test_encoding_of_odd_rows(odd_docs, odd_texts, reference):
    ranks = tokenizer_file(RANKS)
    got = tree_bpe.decode(tree_bpe.encode(odd_docs, ranks), ranks).collect()
    want = [(i, reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in odd_texts]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.bytes)) for r in got), key=str) == sorted(want, key=str)
    assert tree_bpe.encode(odd_docs.limit(0), ranks).count() == 0


def test_token_counts_of_odd_rows(odd_docs, odd_texts):
    tokenizer = library(BYTES)
    got = token_counts.token_counts(odd_docs, tokenizer_file(BYTES), limit=100).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    size = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    want = [(i, len((t or "").encode()), size(t or ""), size(t or "") > 100) for i, t in odd_texts]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_one_pass_answers_several_budgets(odd_docs):
    several = token_counts.token_counts(odd_docs, tokenizer_file(BYTES), budgets=[10, 100, 1000]).select("doc_id", "budget_bytes").collect()
    alone = [token_counts.token_counts(odd_docs, tokenizer_file(BYTES), limit=n).select("doc_id", "limit_bytes").collect() for n in (10, 100, 1000)]
    assert [tuple(r) for r in several] == [(r[0].doc_id, [x.limit_bytes for x in r]) for r in zip(*alone, strict=True)]
    assert token_counts.token_counts(odd_docs.limit(0), tokenizer_file(BYTES), budgets=[5]).count() == 0


def test_pieces_are_the_librarys_ids(odd_docs, odd_texts):
    tokenizer = library(WORDS)
    rows = packing.token_pieces(odd_docs, tokenizer_file(WORDS), max_tokens=64).collect()
    want = Counter()
    for i, t in odd_texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        want.update((i, k, 64 * k, tuple(ids[64 * k : 64 * k + 64])) for k in range(-(-len(ids) // 64)))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    assert all(r.length == len(r.ids) // 4 for r in rows)


def test_words_are_encoded_once_whatever_is_beside_them():
    encoder = packing.WordEncoder(tokenizer_file(WORDS))
    list(encoder.encode(["One, (one) ONE... one's", "one42,,"]))
    assert set(encoder.known) == {"one", ",", "(", ")", "...", "'s", "4", "2", ",,"}


@pytest.fixture(scope="module")
def forgetful():
    return packing.WordEncoder(tokenizer_file(WORDS), limit=5), library(WORDS)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aestEÉİŒσΣ  \n\x1c\xa0''.,%_1²\u0307漢😀"), max_size=40), max_size=5))
def test_word_encoding_equals_library(forgetful, texts):
    encoder, tokenizer = forgetful
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([*texts, "a<|endoftext|>'s"])]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, "a<|endoftext|>'s"]]


def test_sequences_are_gapless_and_full(spark):
    rng, lengths = random.Random(5), []
    for _ in range(900):  # full sequences cut at random, so that 900 is the fewest possible
        cuts = sorted(rng.sample(range(1, 2048), rng.choice([0, 1, 2, 3, 5])))
        lengths += [b - a for a, b in zip([0, *cuts], [*cuts, 2048], strict=True)]
    pieces = spark.createDataFrame([(i % 7, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    placed = packing.pack(pieces, group_rows=1000).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(placed.length) == sorted(lengths)
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (placed.offset == ends - placed.length).all() and ends.max() <= 2048
    assert placed.sequence_id.nunique() <= 1.03 * 900
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_bins_keep_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    bins, offsets = packing.best_fit(lengths, (100, 4, 4000), (1, 1, 1), rule)
    for b in np.unique(bins):
        held = lengths[bins == b]
        assert held.sum() <= 100 and len(held) <= 4 and (held**2).sum() <= 4000
        order = np.argsort(offsets[bins == b])
        assert (offsets[bins == b][order] == np.cumsum(held[order]) - held[order]).all()


def test_document_count_takes_part_in_the_choice():
    lengths = np.array([69, 36, 33, 13])  # two sequences with 31 tokens left each, one holding a document more
    tokens, documents = (packing.best_fit(lengths, (100, 4, 100**2), w)[0].tolist() for w in ((1, 0, 0), (1, 9, 0)))
    assert (tokens, documents) == ([0, 1, 1, 0], [0, 1, 1, 1])
