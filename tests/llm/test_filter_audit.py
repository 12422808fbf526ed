"""Effects of filters in every order against counts by definition."""

import re
from itertools import permutations

from loanlens.llm import filter_audit
from tests.llm.conftest import prose


def failures(rows):
    """The filters that each (id, text) row fails."""
    for i, text in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other in rows),
        }
        yield {name for name, failed in fails.items() if failed}


def test_effects_of_every_order(spark, table, odd_texts):
    more = [(20, prose(5, 250) + " 5%"), (21, prose(5, 250) + " 5%"), (22, "CAPITALS " * 210), (23, prose(6, 300)), (24, prose(6, 300)), (25, prose(7, 400) + " A|B")]
    rows = [*odd_texts, *more]
    labels = spark.createDataFrame([(1, 1, 0), (9, 1, 1), (16, 1, 1), (20, None, 1), (21, 1, None), (24, 0, 1), (24, 1, 0), (99, 1, 1), (22, None, None)], "doc_id long, quality int, toxic int")
    good, toxic = {1, 9, 16, 21, 24, 99}, {9, 16, 20, 24, 99}
    want, failed = set(), list(failures(rows))
    for part in range(3):  # the table deals its sources in turn
        own = [(i, f) for k, ((i, _), f) in enumerate(zip(rows, failed, strict=True)) if k % 3 == part]
        removed = {}
        steps = [(order, k, {i_f[0] for i_f in enumerate(own) if not i_f[1][1] & set(order[:k])}) for order in map("".join, permutations("ABCDE")) for k in range(5)]
        for order, k, left in steps:
            removed[order, k] = [n for n in left if order[k] in own[n][1]]
        for order, k, left in steps:
            name, gone = order[k], removed[order, k]
            redundant = sum(name in f for _, f in own) - len(gone)
            share = sum(len(removed[o, o.index(name)]) for o in map("".join, permutations("ABCDE")))
            want.add((f"s{part}", order, k + 1, len(left) - len(gone), len(gone), redundant, sum(f == {name} for _, f in own), sum(own[n][0] in good for n in gone), sum(own[n][0] in toxic for n in gone), share))
    docs = table(rows)
    got = filter_audit.filter_effects(docs, labels).collect()
    assert len(got) == 3 * 600
    assert set(map(tuple, got)) == want
    assert filter_audit.filter_effects(docs.where("false"), labels).count() == 0
    assert {r.part for r in filter_audit.filter_effects(docs.selectExpr("doc_id", "text", "cast(null as string) source"), labels.where("false")).collect()} == {""}
