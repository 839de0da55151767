import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.arrays import chunk_slices
from hirelake.llm.shingles import compute_shingles
from hirelake.llm.vocabulary import WordCache, split_at_word_ends

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "abcdefgh", " ", "  ", "\n", ",", "“", "\xa0", "好"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_hashes_match_if_and_only_if_shingles_match(texts, width, keep_punctuation):
    pattern = "[^ \n]+" if keep_punctuation else "[^ \n,“\xa0]+"
    tokenized = [re.findall(pattern, (text or "").lower()) for text in texts]
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in tokenized
    ]
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    hashes, sizes = compute_shingles(sliced, width, keep_punctuation)
    shingles = [shingle for text_shingles in expected for shingle in text_shingles]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


@settings(max_examples=100)
@given(TEXTS, st.integers(1, 40))
def test_chunking_and_word_splitting_are_lossless(texts, max_bytes):
    column = pa.array(texts, pa.string())
    assert [
        text for chunk in chunk_slices(column, max_bytes) for text in texts[chunk]
    ] == texts
    words, sizes = split_at_word_ends(column)
    word_iter = iter(words.to_pylist())
    assert ["".join(next(word_iter) for _ in range(n)) for n in sizes] == [
        t or "" for t in texts
    ]


def test_full_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, max_bytes=400)
    for batch in range(10):
        words = ["the", "the", *(f"word {batch} {'x' * size}" for size in range(20))]
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses.count("the") == 1
    assert cache._words.nbytes < 400
