"""Tests that shingle hashes map one-to-one to word n-grams."""

from hypothesis import given
from hypothesis import strategies as st

from cardsieve.llm.shingles import shingle_texts
from tests.llm.support import word_ngrams, spaced_words

FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\x00", "\x08", "\x0e", "a" * 7, " ", "\t", "\r", "\x0b"]
)


@given(
    st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), max_size=5),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes = shingle_texts([text.encode() for text in texts], width)
    ngrams = [word_ngrams(spaced_words(text), width) for text in texts]
    pairs = {
        pair
        for doc in zip(ngrams, hashes, strict=True)
        for pair in zip(*doc, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
