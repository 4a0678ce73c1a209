"""Test that induced sorting builds the same suffix and LCP arrays as a naive sort, in little memory."""

import os
import tracemalloc
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from docloom.llm.suffix_sort import SpillAllocator, sort_suffixes

REPEATED_PATTERN = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=5), st.sampled_from([1, 2, 25])
)
TEXT = st.lists(REPEATED_PATTERN, max_size=12).map(
    lambda patterns: sum((p * n for p, n in patterns), [])
)


@settings(max_examples=150, deadline=None)
@given(
    TEXT,
    st.integers(1, 3),
    st.sampled_from([2, 9, 400]),
    st.sampled_from([5, 64, 2**16]),
)
def test_suffix_and_lcp_arrays_of_repetitive_texts(
    symbols, repeats, max_lcp, block_size
):
    text = symbols * repeats + [0]
    suffix_array, lcp = sort_suffixes(
        np.array(text, np.uint16), 4, max_lcp, SpillAllocator(block_size)
    )
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(expected_order)
    ]
    assert suffix_array.tolist() == expected_order
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in expected_lcp), 0]


def test_sorts_long_symbol_runs_in_few_batches():
    text = np.repeat(np.array([1, 2, 1, 0], np.uint16), [400_000, 1, 400_000, 1])
    suffix_array, lcp = sort_suffixes(text, 3, 400, SpillAllocator())
    assert (
        suffix_array[:3].tolist() == [800_001, 800_000, 799_999]
        and suffix_array[-1] == 400_000
    )
    assert np.count_nonzero(lcp == 400) == 2 * (400_000 - 400) + 1


def test_peak_memory_stays_below_text_size():
    text = np.append(np.random.default_rng(0).integers(1, 5, 400_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    suffix_array, _ = sort_suffixes(text, 5, 400, SpillAllocator(block=2**11))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < text.nbytes
    data = text.astype(np.uint8).tobytes()
    assert all(
        data[a : a + 40] < data[b : b + 40] for a, b in pairwise(suffix_array.tolist())
    )
