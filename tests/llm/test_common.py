"""The bounded memo that the operators keep in Python workers."""

from loanlens.llm.common import RecentCache


def test_memo_is_bounded_by_the_length_of_its_keys():
    met = []
    memo = RecentCache(lambda key: met.append(key) or key.upper(), limit=100, max_size=6400)
    blobs = [f"{i:03}" * 100 for i in range(200)]  # 300 characters each
    for key in [*blobs, "x" * 5000, ""]:
        assert memo[key] == key.upper()
        assert sum(map(len, [*memo, *memo.old])) <= 2 * memo.max_size
    assert memo[blobs[-1]] and len(met) == 202  # still held
    words = RecentCache(len, limit=10)
    assert [words[str(i)] for i in range(95, 130)] == [2] * 5 + [3] * 30 and len(words) + len(words.old) <= 20
