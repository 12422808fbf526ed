"""Words of texts as arrays against the language's own split."""

from hypothesis import given
from hypothesis import strategies as st

from loanlens.llm.words import Words

word = st.one_of(st.text("ab\x00é\x1c\x85 ", min_size=1, max_size=9), st.integers(60, 70).map("a".__mul__), st.integers(14, 18).map("ab\x00é".__mul__))
text = st.lists(st.one_of(word, st.sampled_from(" \t\n\v\f\r"))).map("".join)


@given(st.lists(st.one_of(text, st.lists(word).map(" ".join))))
def test_words_and_their_hashes(texts):
    words, want = Words([t.encode() for t in texts]), [t.encode().split() for t in texts]
    assert words.sizes.tolist() == [len(w) for w in want]
    every = [w for of_text in want for w in of_text]
    hashes = words.hashes().tolist()
    assert len(hashes) == len(every)
    assert len(set(zip(hashes, every, strict=True))) == len(set(hashes)) == len(set(every))
    if every:
        assert words.spell(0, len(every)).encode() == b" " + b" ".join(every) + b" "
