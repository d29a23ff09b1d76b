"""Utilities for limiting the memory footprint of Python workers.

Spark reuses workers across tasks. The Arrow and C library allocators both retain freed memory, so over a chain of
operators a worker would grow to the sum of their peak usage and hold that memory even while idle.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release freed memory before it starts and after it finishes."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper
