"""Test that tasks release freed memory without changing their results."""

import weakref

import pyarrow as pa

from docloom.llm import memory


def test_results_pass_through_lazily():
    @memory.releasing_memory
    def repeat_arrays(arrays, times):
        return (pa.concat_arrays([array] * times) for array in arrays)

    arrays = iter([pa.array([1]), pa.array([2])])
    assert next(repeat_arrays(arrays, times=2)).to_pylist() == [1, 1]
    assert next(arrays).to_pylist() == [2]


def test_trims_heap_after_task_state_is_released(monkeypatch):
    states = weakref.WeakValueDictionary()
    live_counts_at_trim = []
    monkeypatch.setattr(
        memory, "_trim_heap", lambda: live_counts_at_trim.append(len(states))
    )

    @memory.releasing_memory
    def count_distinct(arrays):
        states["seen"] = seen = set()
        for array in arrays:
            seen.update(array.to_pylist())
            yield len(seen)

    assert list(count_distinct([pa.array([1, 2]), pa.array([2, 3])])) == [2, 3]
    assert live_counts_at_trim == [0]
