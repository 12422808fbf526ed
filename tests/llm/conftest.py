"""Small tables made up for the tests, with rows that real corpora surprise with."""

import random

import pytest

# Columns whose names the operators use themselves.
COLUMNS = "doc_id long, text string, source string, n_chars long, key string, row string, value string, text_sha256 string, fingerprint string, kind string, bundle string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("ab an ei lo mu ne ro ti wa zu").replace(" ", "") + rng.choice(["ra", "lin", "to", "quem", "ße", "né"]) + str(rng.randrange(9) or "") for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    long = prose(1, 3000)
    return [
        (1, long), (2, None), (3, ""), (4, " \t\n "), (5, "one"), (6, "one two"), (7, "naïve İstanbul Ünïcode 日本語 👩‍👩‍👧 \x1c\x00 end\n"), (8, prose(2, 120)), (9, prose(2, 120)),
        (9, prose(2, 120)), (10, prose(2, 119) + " other"), (11, "intro " + prose(2, 80) + " outro"), (None, prose(2, 120)), (None, None), (12, "a" * 20000), (13, "the " * 5000), (14, "<|endoftext|>x"), (15, long + " tail"),
    ]


@pytest.fixture(scope="session")
def table(spark):
    """Makes a table of documents from (id, text) pairs."""

    def make(rows, partitions=3):
        full = [(i, t, f"s{k % 3}", None if t is None else len(t), *["x"] * 7) for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, COLUMNS).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_docs(table, odd_texts):
    return table(odd_texts)
