"""Reduce the memory footprint of Python workers.

Spark reuses workers across tasks, and allocators retain freed memory. Unless that memory is released, a
worker stays at its peak usage, and the next operator's allocations add to it.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def lean_worker() -> Iterator[None]:
    """Release memory freed by earlier tasks to the OS on entry, and memory freed by this task on completion."""
    release_free_memory()
    yield
    release_free_memory()


def release_free_memory() -> None:
    """Release unused pages from Arrow's memory pool and, if ``malloc_trim`` is available, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
