"""Tests for the vectorized tokenizer against Python's built-in string functions."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.llm.tasks import split_by_size
from cabledger.llm.tokens import TokenizedTexts, distinct, plain_words, spaced_words

TEXTS_STRATEGY = st.lists(st.text("abAÉé\0\xa0😀 \n\t", max_size=30), max_size=5)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = [re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts]
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in tokenized
    ]
    hashes, offsets = TokenizedTexts.of(texts, spaced_words()).ngrams(width)
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in expected]
    assert np.diff(distinct(hashes, offsets)[1]).tolist() == [
        len(set(ngrams)) for ngrams in expected
    ]
    all_ngrams = [ngram for ngrams in expected for ngram in ngrams]
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


def test_plain_words_ignore_case_and_punctuation():
    words = TokenizedTexts.of(["ÉTÉ, Straße!", "«été» straße"], plain_words())
    assert words.hashes()[:2].tolist() == words.hashes()[2:].tolist()
    assert (words.starts - words.text_starts[[0, 0, 1, 1]]).tolist() == [0, 5, 1, 6]


def test_split_by_size_covers_all_items_and_keeps_them_intact():
    assert split_by_size(np.array([4, 4, 4, 50, 1]), 10) == [(0, 3), (3, 4), (4, 5)]
    assert split_by_size(np.array([]), 10) == []
