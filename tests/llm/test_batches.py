"""Tests for word splitting and hashing against a pure Python reference."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm.batches import chunk_by_size, hash_spans, split_words, hash_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaab\0é\xa0\x1c \n\x0b", max_size=60), min_size=1, max_size=6)
)
def test_word_and_span_hashes_match_only_for_equal_content(texts):
    words, offsets = split_words(pa.array(["left out", *texts])[1:])
    word_list = words.cast(pa.large_binary()).to_pylist()
    assert [word_list[start:stop] for start, stop in pairwise(offsets)] == [
        text.encode().split() for text in texts
    ]

    starts, stops = np.triu_indices(len(word_list) + 1)
    spans = [tuple(word_list[start:stop]) for start, stop in zip(starts, stops)]
    hashes = hash_spans(hash_words(words), starts, stops).tolist()
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


def test_chunks_cover_all_items_and_exceed_limit_by_at_most_one_item():
    assert list(chunk_by_size(np.array([4, 4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(chunk_by_size(np.array([], int), 10)) == []
