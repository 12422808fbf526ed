"""Shared lines and periodic runs against brute force."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import periodic_runs, queries, repeated_lines
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def runs_by_definition(words, min_words=6, repeats=4):
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                part, start, first = words[start : i + q], None, start
                if len(part) >= max(min_words, repeats * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                    found.append((first, len(part), q))
    return sorted(found, key=lambda r: (r[0], r[2]))


periodic = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7), st.integers(0, 8)).map(lambda t: (t[0] * t[1])[: max(1, len(t[0]) * t[1] - t[2])]), max_size=5).map(lambda parts: sum(parts, []))


@settings(max_examples=300, deadline=None)
@given(st.lists(periodic, min_size=1, max_size=4), st.sampled_from([(6, 4), (20, 4), (9, 3), (1, 5)]))
def test_runs_equal_their_definition(documents, rule):
    hashes = np.array([hash((w, 3)) & ((1 << 64) - 1) for d in documents for w in d], np.uint64)
    got = periodic_runs.find_runs(hashes, np.array(list(map(len, documents)), np.int64), *rule)
    assert got == [runs_by_definition(d, *rule) for d in documents]


@pytest.fixture(scope="module")
def repeating(table, odd_texts):
    """Odd texts and others that say a part of themselves again and again."""
    rng, made = random.Random(8), []
    for k in range(40):
        words = prose(k, 60).split()
        at, period = rng.randrange(60), rng.randrange(1, 9)
        made.append((100 + k, " ".join(words[:at] + (words[at : at + period] * rng.randrange(2, 9))[: rng.randrange(3, 60)] + words[at:])))
    rows = [*odd_texts, *made]
    return table(rows), rows


def test_run_summaries(repeating):
    docs, rows = repeating
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        ids = {w: k for k, w in enumerate(dict.fromkeys(words))}
        # The long texts here repeat single words or nothing at all.
        runs = runs_by_definition([ids[w] for w in words]) if len(words) < 1000 else [(0, len(words), 1)] * (len(ids) == 1)
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        repeated = {k for s, n, q in runs for k in range(s + q, s + n)}
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        want.append((i, len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2], digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(" ".join(w for k, w in enumerate(words) if k not in repeated))))
    got = queries.run_summary(periodic_runs.periodic_runs(docs)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0


def test_perfect_hash_numbers_all_lines_and_knows_no_others():
    rng = np.random.default_rng(4)
    keys, fingerprints = rng.integers(0, 1 << 63, 5000).astype(np.uint64), rng.integers(0, 1 << 32, 5000).astype(np.uint32)
    keys[1:10] = keys[0]  # lines with one key differ by their fingerprints
    known = repeated_lines.PerfectHash.build(keys, fingerprints)
    assert sorted(known.numbers(keys, fingerprints).tolist()) == list(range(5000))
    other = known.numbers(keys + np.uint64(1), fingerprints)
    assert other.min() >= -1 and other.max() < 5000
    assert repeated_lines.PerfectHash.build(keys[:0], fingerprints[:0]).numbers(keys[:2], fingerprints[:2]).tolist() == [-1, -1]


def line_key(line):
    key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    return key if len(key) >= 20 else None


@pytest.mark.parametrize("shard_lines", [1 << 20, 40])
def test_shared_lines(table, odd_texts, monkeypatch, shard_lines):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    rng = random.Random(2)
    pool = [prose(k, 4) for k in range(30)] + ["short", "", "ä" * 19, "ä" * 20, "日本" * 10]
    messy = lambda line: rng.choice(["", " ", "\t"]) + (line.upper() if line.isascii() and rng.random() < 0.3 else line) + rng.choice(["", "\r", " \x0b"])
    rows = [*odd_texts, *((50 + k, "\n".join(messy(rng.choice(pool)) for _ in range(rng.randrange(1, 12)))) for k in range(60)), (None, pool[0] + "\n" + pool[1])]
    held = {}
    for i, text in rows:
        for key in {line_key(line) for line in (text or "").split("\n")} - {None}:
            held.setdefault(key, []).append(-1 if i is None else i)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        own = -1 if i is None else i
        kept = [line for line in lines if not (key := line_key(line)) or len(held[key]) < 3 or max(held[key]) == own]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    docs = table(rows)
    assert sorted(map(tuple, repeated_lines.remove_lines(docs).collect()), key=str) == sorted(want, key=str)
    assert sum(n for _, _, n, _ in want) > 50
    assert repeated_lines.remove_lines(docs.where("false")).count() == 0
    assert not docs.sparkSession.catalog.listTables()
