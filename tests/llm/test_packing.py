"""Test the language model's hashing, sorting and packing against pure Python on synthetic values."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.context_tree import sort_with_indices
from roadflow.llm.packing import HASH, REAL, SMALL, PackLayout
from roadflow.llm.word_hashes import hash_words
from tests.llm.support import EDGE_CASE_TEXTS, lower_ascii, split_words

LONGS = st.integers(-(2**63), 2**63 - 1)


def test_words_share_a_hash_only_if_they_are_equal():
    variants = [
        "a" * n_before + char + "a" * n_after
        for n_before in range(36)
        for char in "aAb\0é"
        for n_after in range(10)
    ]
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        " ".join(variants),
        "\t\n".join(reversed(variants)),
    ]
    hashes, n_words = hash_words(pa.array([text.encode() for text in texts]))
    words = [word for text in texts for word in split_words(lower_ascii(text))]
    assert n_words.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist(), strict=True)))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@given(st.lists(st.integers(-9, 9)) | st.lists(LONGS | st.integers(2**62, 2**62 + 9)))
@settings(max_examples=500, deadline=None)
def test_sorting_is_exact_for_values_that_differ_in_low_bits(values):
    sorted_values, indices = sort_with_indices(np.array(values, np.int64))
    assert sorted_values.tolist() == sorted(values)
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2**63 - 1)),
            st.lists(LONGS),
            st.lists(st.floats(allow_nan=False)),
        )
    )
)
@settings(deadline=None)
def test_pack_unpack_round_trip_with_mixed_widths_and_lengths(batches):
    layout = PackLayout(counts=SMALL, keys=HASH, scores=REAL)
    columns = layout.unpack(
        layout.pack(*map(np.array, batch, (np.int64, np.int64, float)))
        for batch in batches
    )
    assert [column.tolist() for column in columns] == [
        [x for batch in batches for x in batch[i]] for i in range(3)
    ]
