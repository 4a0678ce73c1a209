"""Release unused Python worker memory between tasks.

Spark reuses its workers, and their allocators retain freed memory. Without an explicit release,
each worker would hold its peak Arrow and C library allocations for the lifetime of the executor.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a function over Arrow batches to return freed memory to the operating system."""

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        for result in task(*args, **kwargs):
            yield result
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()
        _trim_heap()

    return wrapper


def _trim_heap() -> None:
    """Release free heap memory with `malloc_trim`, which is only available in glibc."""
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
