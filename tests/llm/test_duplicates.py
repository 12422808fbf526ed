"""Exact and near duplicates and repeated passages against brute force."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from loanlens.llm import exact_dedup, repeated_phrases, simhash
from loanlens.llm.components import components
from tests.llm.conftest import prose


def test_equal_texts(odd_docs, odd_texts):
    got = exact_dedup.exact_duplicates(odd_docs, bucket_bytes=2000).collect()
    ids = {}
    for i, t in odd_texts:
        ids.setdefault(t or "", []).append(i)
    want = []
    for i, t in odd_texts:
        same = ids[t or ""]
        keep = max((x for x in same if x is not None), default=None)
        want.append((i, keep, len(same), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_directory_splits_full_buckets_only():
    assert exact_dedup.grow_directory(np.ones(8), 100).tolist() == [0]
    assert exact_dedup.grow_directory(np.ones(8), 2).tolist() == [0, 1, 2, 3]
    assert exact_dedup.grow_directory(np.array([0, 0, 0, 0, 0, 0, 0, 50.0]), 2).tolist() == [0, 0, 0, 0, 1, 1, 2, 3]


def test_texts_with_one_key_are_told_apart(spark):
    """A key that two texts share is made up; their rows come in any order."""
    rows = spark.createDataFrame([(1, "b", 3, 1), (1, "a", 5, 2), (1, "b", 9, 1), (2, "a", None, 1)], "key long, text string, keep_id long, group_size long")
    found = exact_dedup.resolve(iter(rows.toArrow().to_batches()))
    got = sorted((r["text_sha256"], r["keep_id"], r["group_size"]) for b in found for r in b.to_pylist() if r["keep_id"])
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == sorted([(digest("b"), 9, 2), (digest("a"), 5, 2)])


def test_one_document_of_each_text_stays_whole(odd_docs, odd_texts):
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(t or "" for _, t, *_ in left.collect()) == sorted({t or "" for _, t in odd_texts})


def reference_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, distance=3):
    groups = {p: p for p in prints}

    def top(p):
        while groups[p] != p:
            p = groups[p]
        return p

    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= distance and top(a) != top(b):
                groups[top(a)] = top(b)
    return {p: top(p) for p in groups}


def test_fingerprints_and_groups(odd_docs, odd_texts):
    prints = [(i, reference_fingerprint(t)) for i, t in odd_texts]
    root, smallest = reachable([p for _, p in prints]), {}
    for i, p in prints:
        if i is not None:
            smallest[root[p]] = min(i, smallest.get(root[p], i))
    got = simhash.near_duplicates(odd_docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, f"{p:016x}", smallest.get(root[p])) for i, p in prints), key=str)


@pytest.mark.parametrize("block_rows", [7, 1 << 16])
def test_all_links_within_the_distance_are_found(spark, block_rows):
    """Made-up fingerprints: some at random, many around one of them."""
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 300, np.uint64)
    for _ in range(300):
        values = np.append(values, values[300 if len(values) > 300 and rng.random() < 0.5 else rng.integers(len(values))] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5)).astype(np.uint64)))
    values = np.unique(values)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = components(simhash.similar_fingerprints(prints, 3, block_rows)).collect()
    root = reachable(values.tolist())
    want = {}
    for p in values.tolist():
        want.setdefault(root[p], set()).add(p)
    got = {}
    for node, top in found:
        got.setdefault(top, set()).add(node % (1 << 64))
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_near_duplicates_leave_one_of_each_group(odd_docs):
    left = simhash.drop_near_duplicates(odd_docs)
    groups = simhash.near_duplicates(odd_docs).select("root").distinct().count()
    assert left.columns == odd_docs.columns and left.count() == groups


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def without_repeats(rows, size):
    first = {}
    order = lambda i: float("inf") if i is None else i
    cut = lambda t: [w for w in re.split("[\x20\x09-\x0d]+", t or "") if w]
    for i, t in rows:
        w = cut(t)
        for p in range(len(w) - size + 1):
            k = tuple(w[p : p + size])
            first[k] = min(order(i), first.get(k, order(i)))
    for i, t in rows:
        w = cut(t)
        gone = {q for p in range(len(w) - size + 1) if first[tuple(w[p : p + size])] < order(i) for q in range(p, p + size)}
        yield i, len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone)


def test_repeated_passages(odd_docs, odd_texts, table):
    got = repeated_phrases.remove_repeats(odd_docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(without_repeats(odd_texts, 50), key=str)
    passage = prose(8, 51)  # exactly one word longer than a window, in different surroundings
    rows = [(i, f"{prose(20 + i, 40 + i)} {passage if i % 2 else passage.split(' ', 1)[1]} {prose(50 + i, 60)}") for i in range(12)]
    got = repeated_phrases.remove_repeats(table(rows)).collect()
    assert sorted(map(tuple, got)) == sorted(without_repeats(rows, 50))
    assert repeated_phrases.remove_repeats(odd_docs.limit(0)).count() == 0
