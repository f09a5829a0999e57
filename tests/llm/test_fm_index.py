"""The in-task structures: words of a batch, and the FM-index over them."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from wickwork.llm.arrays import counts_to_offsets
from wickwork.llm.fm_index import FMIndex, MatchingIndex
from wickwork.llm.words import TokenizedTexts

shards = st.lists(
    st.lists(st.sampled_from([0, 0, 0, 0, 1, 1, 2, 3]), max_size=40),
    min_size=1,
    max_size=6,
)
phrases = st.lists(
    st.lists(st.integers(0, 4), min_size=1, max_size=9), min_size=1, max_size=6
)


def encode_texts(
    texts: list[list[int]], shard: list[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = {
        word: number
        for number, word in enumerate({word for text in shard for word in text})
    }
    words = [vocabulary.get(word, -1) for text in texts for word in text]
    return np.array(words, np.int64), np.array([len(text) for text in texts])


def find_occurrences(shard: list[list[int]], phrase: list[int]) -> list[int]:
    firsts = counts_to_offsets([len(text) for text in shard])
    places = (
        (first + at, text[at:])
        for first, text in zip(firsts, shard)
        for at in range(len(text))
    )
    return [place for place, rest in places if rest[: len(phrase)] == phrase]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAé\0 \n\t\U0001f600") | st.text("ab", min_size=60),
        min_size=1,
    )
)
def test_words_are_split_numbered_and_hashed_consistently(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [brute_force.split_words(text) for text in texts]
    numbers, vocabulary = words.encoded()
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in vocabulary.take(numbers).to_pylist()] == sum(
        expected, []
    )
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), numbers)))
        == len(vocabulary)
    )


@settings(deadline=None)
@given(shards, phrases, st.sampled_from([1, 3, 16]))
def test_search_and_locate_find_every_occurrence(shard, wanted, sample_every):
    index, (words, lengths) = FMIndex(
        *encode_texts(shard, shard), sample_every
    ), encode_texts(wanted, shard)
    intervals = index.find(words, counts_to_offsets(lengths)[:-1], lengths)
    for number, phrase in enumerate(wanted):
        assert sorted(index.locate(intervals[:, [number]])) == find_occurrences(
            shard, phrase
        )


@settings(deadline=None)
@given(shards, phrases, st.integers(1, 3))
def test_matching_statistics_are_the_longest_frequent_matches(shard, others, needed):
    streamed = shard + others
    expected = [
        sum(
            len(find_occurrences(shard, text[at:end])) >= needed
            for end in range(at + 1, len(text) + 1)
        )
        for text in streamed
        for at in range(len(text))
    ]
    index = MatchingIndex(*encode_texts(shard, shard))
    assert (
        index.matching_statistics(
            *encode_texts(streamed, shard), np.full(len(streamed), needed)
        ).tolist()
        == expected
    )


def test_the_wavelet_tree_stays_within_a_bit_of_the_entropy():
    _, words, counts = np.unique(
        np.random.default_rng(0).zipf(1.3, 50_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -np.sum(counts * np.log2(counts / len(words)))
    levels = FMIndex(words, np.array([len(words)])).transform.levels
    assert entropy <= sum(level.size for level in levels) <= entropy + len(words)
