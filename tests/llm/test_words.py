"""Test the vectorised word splitter against equivalent regular expressions."""

import re

from hypothesis import given
from hypothesis import strategies as st

from tabml.llm.batches import TextCache
from tabml.llm.words import SPLIT_ON_PUNCTUATION, SPLIT_ON_WHITESPACE, TokenisedTexts

PATTERNS = {
    SPLIT_ON_WHITESPACE: rb"[^\x20\x09-\x0D]+",
    SPLIT_ON_PUNCTUATION: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "\0",
    " ",
    "\v",
    "\x1c",
    "\xa0",
    "_",
    "7",
    "abcdefgh",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map(
        lambda parts: "".join(parts).encode()
    ),
    max_size=6,
)


@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 4))
def test_shingle_hashes_are_consistent_and_collision_free(texts, split_mode, width):
    tokenised = TokenisedTexts(texts, split_mode)
    pairs = set()
    for text, hashes in zip(
        texts, tokenised.per_text(tokenised.shingle_hashes(width), width), strict=True
    ):
        words = re.findall(PATTERNS[split_mode], text.lower())
        shingles = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(shingles, hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_text_cache_reuses_results_and_evicts_when_full():
    cache = TextCache(max_chars=4)
    assert cache.results(len, ["ab", "c"]) == [2, 1]
    assert cache.results(str.upper, ["ab", "de"]) == [2, "DE"]
    assert cache.results(str.upper, ["ab"]) == ["AB"]
